"""The corpus pipeline as a whole, over small tables made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _text(seed: int, count: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(count))


def _folder(spark, path, docs, labels, items) -> str:
    spark.createDataFrame([(i, t, "en", s, None if t is None else len(t)) for i, t, s in docs], DOCS).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return str(path)


@pytest.fixture(scope="module")
def mixed(spark, tmp_path_factory):
    """Ids that the pipeline keeps, with the text that it keeps of each."""
    item, line = _text(900, 20), "All of our sites share this line"
    clean = [(i, _text(i), "abc"[i % 3]) for i in range(200)]
    toxic = [(i, f"{_text(i, 30)} you grubbly snorkwit {_text(i + 5000, 20)} grubbly snorkwit", "abc"[i % 3]) for i in range(200, 300)]
    planted = [
        (400, clean[0][1], "a"),  # an exact copy
        (401, clean[1][1] + " end", "b"),  # a near copy
        (402, f"{_text(402)} {item} {_text(403)}", "c"),  # a benchmark passage
        *[(410 + k, f"{line}\n{_text(410 + k)}", f"site{k}") for k in range(6)],
        (None, _text(420), "a"),
        (421, None, "a"),
        (422, "", None),
    ]
    labels = [(i, 1, int(i >= 200)) for i in range(300)]
    folder = _folder(spark, tmp_path_factory.mktemp("corpus"), clean + toxic + planted, labels, [(1, item), (2, None)])
    return {r.doc_id: r.text for r in corpus_pipeline.run(spark, folder).collect()}


def test_toxic_copied_and_leaked_documents_go(mixed):
    assert not any(i in mixed for i in range(200, 300))
    assert not {400, 401, 402} & set(mixed)


def test_shared_lines_stay_once(mixed):
    holders = [i for i, text in mixed.items() if text and text.startswith("All of our sites")]
    assert holders == [410] or holders == []


def test_clean_documents_are_read_whole(mixed):
    kept = [i for i in range(200) if i in mixed]
    assert len(kept) > 100
    assert all(mixed[i] == _text(i) for i in kept)


def test_empty_tables_give_an_empty_mix(spark, tmp_path):
    folder = _folder(spark, tmp_path, [], [], [])
    assert corpus_pipeline.run(spark, folder).count() == 0
