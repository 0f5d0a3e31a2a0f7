"""Written forms of CSV fields, and features that don't vary."""

from __future__ import annotations

import pytest
from marquee.sources.csv import read_ratings_csv

HEADER = "rating_id,user_id,movie_id,rating,rating_date"


@pytest.mark.parametrize("day", ["2024", "2024-05", "2024-05-01 junk", "2024-5-1", "2024-02-30"])
def test_a_day_in_another_form_fails_the_read(spark, tmp_path, day):
    (tmp_path / "ratings.csv").write_text(f"{HEADER}\n1,2,3,4,{day}\n")
    with pytest.raises(Exception, match="malformed record"):
        read_ratings_csv(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("rating", ["4.0", " 4", "4e0", "four", "99999999999"])
def test_a_number_in_another_form_fails_the_read(spark, tmp_path, rating):
    (tmp_path / "ratings.csv").write_text(f"{HEADER}\n1,2,3,{rating},2024-05-01\n")
    with pytest.raises(Exception, match="malformed record"):
        read_ratings_csv(spark, str(tmp_path)).collect()


def test_sound_and_empty_fields_are_read(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(f"{HEADER}\n1,2,3,-4,2024-05-01\n2,,,,\n")
    assert [tuple(map(str, r)) for r in read_ratings_csv(spark, str(tmp_path)).orderBy("rating_id").collect()] == [("1", "2", "3", "-4", "2024-05-01"), ("2", "None", "None", "None", "None")]
