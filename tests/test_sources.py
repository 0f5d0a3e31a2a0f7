"""CSV readers, landing load and JDBC option handling."""

from __future__ import annotations

import os
import tempfile

import pytest

from marquee.sources import csv, sinks


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="marquee-csv-")
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8") as fh:
        fh.write(text)
    return folder


def test_movie_csv_keeps_multiline_records(spark):
    # made-up catalogue rows for the test
    text = (
        "movie_id,title,type,director,release_year,duration,rating,description\n"
        '1,"A, B",Movie,Ann,2001,90 min,PG,"first line\nsecond line"\n'
        '2,"Say ""hi""",TV Show,,2002,2 Seasons,TV-14,NA\n'
        '3," padded ",Movie,Bo,,90 min,G,Ünïcode 日本\n'
    )
    rows = {r.movie_id: r for r in csv.read_movies_csv(spark, _write(text)).collect()}
    assert len(rows) == 3
    assert rows[1].title == "A, B" and rows[1].description == "first line\nsecond line"
    assert rows[2].title == 'Say "hi"' and rows[2].director is None and rows[2].description == "NA"
    assert rows[3].title == " padded " and rows[3].release_year is None and rows[3].description == "Ünïcode 日本"


def test_ratings_csv_rejects_a_decimal_score(spark):
    good = "rating_id,user_id,movie_id,rating,rating_date\n1,2,3,4,2024-01-01\n2,,3,,\n"
    rows = csv.read_ratings_csv(spark, _write(good)).collect()
    assert [tuple(r) for r in rows][1] == (2, None, 3, None, None)
    bad = "rating_id,user_id,movie_id,rating,rating_date\n1,2,3,4.0,2024-01-01\n"
    for use in (lambda df: df.collect(), lambda df: df.count(), lambda df: df.select("user_id").collect()):
        with pytest.raises(Exception, match="malformed record"):
            use(csv.read_ratings_csv(spark, _write(bad)))
    swapped = "rating_id,movie_id,user_id,rating,rating_date\n1,2,3,4,2024-01-01\n"
    with pytest.raises(Exception, match="header"):
        csv.read_ratings_csv(spark, _write(swapped)).collect()


def test_an_unfinished_write_leaves_the_old_table(spark, monkeypatch):
    target = tempfile.mkdtemp(prefix="marquee-tables-")
    sinks.write_table(spark.range(3), target, "t")

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(sinks, "read_if_written", stop)  # comes after the data, before the log
        sinks.write_table(spark.range(5), target, "t")
    assert sinks.read_table(spark, target, "t").count() == 3
    sinks.write_table(spark.range(5), target, "t")
    assert sinks.read_table(spark, target, "t").count() == 5
