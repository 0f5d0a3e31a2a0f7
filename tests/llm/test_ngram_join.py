"""The n-gram join against a comparison of all pairs."""

from __future__ import annotations

import random
import re
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pytest

from marquee.llm import ngram_join
from marquee.llm.ngram_join import meeting_pairs, overlaps, similar_documents

SCHEMA = "doc_id long, text string"
LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def all_pairs(docs, width, percent):
    """The expected rows: id, set size, component and links."""
    sets = []
    for r in docs:
        words = re.findall(r"[^\x20\x09-\x0D]+", (r.text or "").translate(LOWER))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    least = {r.doc_id: r.doc_id for r in docs}

    def root(node):
        while least[node] != node:
            node = least[node]
        return node

    links = [0] * len(docs)
    for i, a in enumerate(sets):
        for j in range(i):
            b = sets[j]
            if None not in (docs[i].doc_id, docs[j].doc_id) and a and b and 100 * len(a & b) >= percent * len(a | b):
                links[i] += 1
                links[j] += 1
                x, y = root(docs[i].doc_id), root(docs[j].doc_id)
                least[max(x, y)] = min(x, y)
    return sorted(((r.doc_id, len(s), None if r.doc_id is None else root(r.doc_id), n) for r, s, n in zip(docs, sets, links, strict=True)), key=str)


def found(df, width, percent):
    columns = ("doc_id", "n_shingles", "component_id", "n_links")
    return sorted((tuple(r[c] for c in columns) for r in similar_documents(df, width, percent).collect()), key=str)


def groups_of_copies(seed):
    """Made-up texts: groups of near copies of all sizes, some with a common passage."""
    pick = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = pick.choices(words, k=60)
    rows = []
    for group in range(12):
        base = pick.choices(words, k=pick.choice([3, 8, 30, 90, 200])) + (passage if group % 3 == 0 else [])
        for _ in range(pick.choice([1, 2, 5, 40])):
            copy = list(base)
            for _ in range(pick.randint(0, 3)):
                copy[pick.randrange(len(copy))] = pick.choice(words)
            rows.append((len(rows) * 7 % 1009, " ".join(copy)))
    return rows


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 60)])
def test_equals_the_comparison_of_all_pairs(spark, width, percent):
    rows = groups_of_copies(width)
    rows += [(2001, None), (2002, ""), (2003, "a"), (2004, "A "), (None, rows[0][1]), rows[1], rows[1], (2005, " \t\n")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(5)
    assert found(df, width, percent) == all_pairs(df.collect(), width, percent)


def test_small_families_and_lists_lose_no_link(spark, monkeypatch):
    for name, value in {"FAMILY_SETS": 3, "FAMILY_GRAMS": 500, "LIST_PART": 4, "LISTS": 50, "BUCKET": 500}.items():
        monkeypatch.setattr(ngram_join, name, value)
    df = spark.createDataFrame(groups_of_copies(9), SCHEMA)
    assert found(df, 4, 85) == all_pairs(df.collect(), 4, 85)


def test_empty_table_and_clashing_columns(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert similar_documents(empty).count() == 0
    names = ["digest", "node", "key", "family", "grams", "copies", "links", "component", "part"]
    df = spark.createDataFrame([(2, "a b c d e f"), (1, "a b c d e f")], SCHEMA).selectExpr("*", *[f"1 as {n}" for n in names])
    assert found(df, 4, 85) == [(1, 3, 1, 1), (2, 3, 1, 1)]


def test_overlaps_follow_from_differences():
    pick = np.random.default_rng(3)
    sets = [np.unique(pick.integers(0, 60, n).astype(np.uint64)) for n in (40, 45, 30, 1, 50)]
    wanted = [[len(np.intersect1d(a, b)) for b in sets] for a in sets[:3]]
    assert overlaps(sets[:3], sets).tolist() == wanted


def test_skipping_keeps_every_pair_that_can_be_linked():
    pick = np.random.default_rng(4)
    low = pick.integers(5, 40, 60)
    high, rest = low + pick.integers(0, 4, 60), low - pick.integers(0, 5, 60)
    pairs = {frozenset((int(i), int(j))) for i, j in zip(*meeting_pairs(low, high, rest, 85), strict=True)}
    for i in range(60):
        for j in range(i):
            needed = -(-85 * (low[i] + low[j]) // 185)
            small, large = sorted((i, j), key=lambda k: low[k])
            possible = min(rest[i], rest[j]) >= needed and 100 * high[small] >= 85 * low[large]
            assert (frozenset((i, j)) in pairs) == possible


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_small_set_within_one_that_has_an_n_gram_more(spark, width, percent):
    """Made-up texts of growing length, each the start of the next: short ones lack nothing in longer ones."""
    words = [f"w{i}" for i in range(14)]
    docs = spark.createDataFrame([(i, " ".join(words[:i])) for i in range(1, 15)], SCHEMA)
    assert found(docs, width, percent) == all_pairs(docs.collect(), width, percent)
