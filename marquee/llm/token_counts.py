"""Token counts of whole texts under a byte-pair vocabulary.

Pre-tokens of a batch lie side by side in one symbol array. In every step each
pre-token merges all places of its lowest-ranked pair at once, so the number of
steps follows the longest pre-token and not the size of the batch. Only counts
leave a task; no token ids are built.

The vocabulary is a ``tokenizers`` JSON file of a byte-level BPE model whose
words end in a suffix. Its own settings apply: NFC, white space folded, lower
case, and special strings inside a text counted as one token each.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.sources.tables import table_scan

#: Distinct chunks whose counts a task remembers.
REMEMBERED = 500_000
#: Characters taken up at once.
WORK_CHARS = 2_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies.

    Printable Latin-1 bytes stand for themselves; the others take the letters
    from U+0100 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


class TokenCounter:
    """Counts tokens with the merges of one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        model, vocabulary = spec["model"], spec["model"]["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [m if isinstance(m, list) else m.split(" ") for m in model["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(pairs, kind="stable")
        self.pairs, self.ranks = pairs[order], order
        joined = [a.removesuffix(suffix) + b if suffix else a + b for a, b in merges]
        self.merged = np.array([vocabulary[t] for t in joined], np.int64)
        letters = byte_letters()
        self.inner = np.array([vocabulary[c] for c in letters], np.int64)
        self.last = np.array([vocabulary[c + suffix] for c in letters], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)")
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(split["pattern"]["Regex"])
        self.known: dict[str, int] = {}

    def chunks(self, text: str) -> tuple[int, list[str]]:
        """The number of special strings in ``text``, and the rest cut at blanks.

        No pre-token holds white space, so each chunk can be counted on its own.
        """
        parts = self.special.split(text)
        found: list[str] = []
        for part in parts:
            # Capital sigma has one lower-case form here, at a word's end too.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            found += plain.replace("\n", " ").split(" ")
        return len(parts) - 1, found

    def merge(self, words: list[str]) -> np.ndarray:
        """The number of symbols that each pre-token ends with."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(r) for r in raw], np.int64)
        data = np.frombuffer(b"".join(raw), np.uint8)
        symbols = self.inner[data]
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self.last[data[ends]]
        word = np.repeat(np.arange(len(words)), lengths)
        counts = lengths.copy()
        none = len(self.ranks)
        ranks = np.full(len(symbols), none)
        changed = np.arange(len(symbols) - 1)
        while True:
            changed = changed[word[changed] == word[changed + 1]]
            keys = symbols[changed] << 32 | symbols[changed + 1]
            at = np.minimum(np.searchsorted(self.pairs, keys), none - 1)
            ranks[changed] = np.where(self.pairs[at] == keys, self.ranks[at], none)
            begin = np.flatnonzero(np.diff(word, prepend=-1))
            if not len(begin):
                break
            lowest = np.minimum.reduceat(ranks, begin)
            lowest = np.repeat(lowest, np.diff(np.append(begin, len(word))))
            places = np.flatnonzero((ranks == lowest) & (ranks < none))
            # Of places that overlap (as in "aaa"), every other one merges.
            run = np.flatnonzero(np.diff(places, prepend=-2) != 1)
            nth = np.arange(len(places)) - np.repeat(run, np.diff(np.append(run, len(places))))
            places = places[nth % 2 == 0]
            np.subtract.at(counts, word[places], 1)
            symbols[places] = self.merged[ranks[places]]
            keep = lowest < none  # a word without a pair left is done
            keep[places + 1] = False
            # Only a merged symbol and the one before it have new pairs.
            new = np.zeros(len(symbols), bool)
            new[places] = True
            new[places[places > 0] - 1] = True
            ranks[places] = none
            symbols, word, ranks = symbols[keep], word[keep], ranks[keep]
            changed = np.flatnonzero(new[keep])
            ranks[changed] = none
            changed = changed[changed < len(symbols) - 1]
        return counts

    def learn(self, chunks: list[str]) -> None:
        """Counts the tokens of chunks not seen before."""
        cut = [self.split.findall(chunk) for chunk in chunks]
        words = list({w for found in cut for w in found})
        symbols = dict(zip(words, self.merge(words).tolist(), strict=True)) if words else {}
        self.known.update((chunk, sum(map(symbols.__getitem__, found))) for chunk, found in zip(chunks, cut, strict=True))

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        cut = [self.chunks(t) for t in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        self.learn(list({c for _, chunks in cut for c in chunks if c not in self.known}))
        return [n + sum(map(self.known.__getitem__, chunks)) for n, chunks in cut]


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = 2048) -> DataFrame:
    """Token counts of ``docs`` (``doc_id``, ``text``) under a vocabulary file.

    ``vocabulary`` is a path on the machine that starts the job; Spark hands the
    file to every executor. Returns one row per input row: ``doc_id``,
    ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit`` (more tokens than
    ``limit``). A null text counts as empty.
    """
    docs.sparkSession.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(SparkFiles.get(name))
        for batch in batches:
            texts, counts, at = batch.column(2), [], 0
            while at < len(texts):
                part, size = [], 0
                while at < len(texts) and size < WORK_CHARS:
                    part.append(texts[at].as_py())
                    size += len(part[-1])
                    at += 1
                counts += counter.count(part)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", F.octet_length(text).cast("long").alias("n_bytes"), text.alias("text"))
    kind = dict(docs.dtypes)["doc_id"]
    return rows.mapInArrow(run, f"doc_id {kind}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens per document, and which documents exceed a context of 2,048."""
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return count_tokens(table_scan(spark, source_dir, "documents"), vocabulary)
