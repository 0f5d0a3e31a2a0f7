"""Fingerprints against a count of every bit of every paragraph's hashes."""

from __future__ import annotations

import re

import xxhash
from pyspark.sql import functions as F

from marquee.llm.fingerprints import BLANKS, MODULUS, PART_BITS, PARTS, PARAGRAPH_END, SEEDS, fingerprint


def counted(text: str | None) -> list[int]:
    paragraphs = re.split(PARAGRAPH_END, text or "")
    full = [p for p in paragraphs if p.strip(BLANKS)]
    # Blank paragraphs are summed part by part, others bit by bit.
    blank = [xxhash.xxh64_intdigest(p.encode(), 42) for p in paragraphs if not p.strip(BLANKS)]
    words = [len(full) % MODULUS]
    words.append(sum(sum((h >> PART_BITS * part) % MODULUS for h in blank) % MODULUS << PART_BITS * part for part in range(PARTS)))
    for seed in SEEDS:
        start = xxhash.xxh64_intdigest(seed.to_bytes(4, "little"), 42)
        own = [xxhash.xxh64_intdigest(p.encode(), start) for p in full]
        for bit in range(PART_BITS):
            words.append(sum(sum(h >> PART_BITS * part + bit & 1 for h in own) % MODULUS << PART_BITS * part for part in range(PARTS)))
    return words


def test_fingerprints_count_the_bits_of_all_paragraphs(spark):
    texts = [None, "", " ", "One.", "One. Two! Three?\nFour\n\n \t\nOne.", "Ünï 漢字. " * 300 + "\n" * 50, "a\n" * 5000]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, text string").select("k", fingerprint(F.col("text")).alias("f")).collect()
    assert {r.k: r.f for r in rows} == {k: counted(text) for k, text in enumerate(texts)}
