"""Benchmark passages: every short item is found as brute force finds it."""

from __future__ import annotations

import random

from marquee.llm import decontamination

DOCS = "doc_id long, text string"
ITEMS = "item_id long, text string"


def _leaks(spark, docs, items):
    found = decontamination.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, ITEMS))
    return {(r.doc_id, r.item_id): r.equal_words for r in found.collect()}


def test_any_word_of_a_short_item_may_be_replaced(spark):
    item = "which river flows through vienna".split()
    docs, items = [], []
    for extra in range(6):  # items of 5 to 10 words
        words = [f"{w}{extra}" for w in [*item, *"and on to the sea".split()][: 5 + extra]]
        items.append((extra, " ".join(words)))
        for k in range(len(words)):
            docs.append((100 * extra + k, " ".join(["so", "they", "ask", *words[:k], "other", *words[k + 1 :], "today"])))
    assert _leaks(spark, docs, items) == {(doc, doc // 100): len(items[doc // 100][1].split()) - 1 for doc, _ in docs}


def test_names_match_whole_texts_only(spark):
    docs = [(1, "Paris!"), (2, "paris is a city"), (3, "New York"), (4, "York New"), (5, "the new york city hall"), (6, None), (7, "")]
    items = [(1, "Paris"), (2, "new york"), (3, None), (4, "")]
    assert _leaks(spark, docs, items) == {(1, 1): 1, (3, 2): 2}


def test_short_items_match_brute_force(spark):
    draw = random.Random(5)
    words = [f"w{k}" for k in range(9)]
    items = [(k, " ".join(draw.choices(words, k=5 + k % 11))) for k in range(66)]  # 5 to 15 words
    docs = []
    for k in range(132):  # an item with up to four words replaced, between other words
        passage = items[k % 66][1].split()
        for at in draw.sample(range(len(passage)), k=k % 5):
            passage[at] = draw.choice(words)
        docs.append((k, " ".join([*draw.choices(words, k=k % 7), *passage, *draw.choices(words, k=k % 4)])))
    expected = {}
    for doc, text in docs:
        for item, passage in items:
            a, b = text.split(), passage.split()
            needed = -(-4 * len(b) // 5)
            best = max((sum(a[s + k] == w for k, w in enumerate(b) if 0 <= s + k < len(a)) for s in range(-len(b), len(a))), default=0)
            if best >= needed:
                expected[doc, item] = best
    assert len(expected) > 50
    assert _leaks(spark, docs, items) == expected
