"""How the tokens of two tokenizers line up in the same texts.

Each text is encoded twice. The byte offsets where tokens end are the keys of one
dictionary per tokenizer, and the offsets that both hold cut the text into groups
of tokens that cover the same bytes. Inside a group every A token is linked with
each B token whose bytes overlap its own.

How often two ids are linked, in documents, is counted over the whole corpus and
brought back to each document's links. Documents are dealt into chunks of a few
million links: a chunk sends each of its id pairs once, and gets one count back
for it, so a frequent pair costs a row per chunk and not one per link.

A is a byte-level BPE vocabulary in a ``tokenizers`` JSON file, B a
``sentencepiece`` model. Special strings inside a text are plain text.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.token_counts import byte_letters
from marquee.session import materialize
from marquee.sources.tables import table_scan

#: Characters encoded at once, links and documents in one chunk.
WORK_CHARS, CHUNK_LINKS, CHUNK_DOCS = 1_000_000, 4_000_000, 50_000

#: How byte-level vocabularies cut a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_SCHEMA = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, n_unique long, groups_sha256 string, links binary, pairs array<long>, held array<long>"


def _decimals(count: int) -> tuple[np.ndarray, np.ndarray]:
    """The decimal digits of each id below ``count`` as bytes, and their number."""
    width = len(str(count))
    table = np.zeros((count, width + 1), np.uint8)
    text = np.array([str(i).encode() for i in range(count)], f"S{width}")
    table[:, :width] = text.view(np.uint8).reshape(count, width)
    return table, (table > 0).sum(axis=1)


class Aligner:
    """Encodes texts with both vocabularies and lines up the tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        with open(byte_file, encoding="utf-8") as file:
            spec = json.load(file)
        special = {t["content"] for t in spec["added_tokens"]}
        values = {letter: byte for byte, letter in enumerate(byte_letters())}
        ranks = {bytes(values[c] for c in token): i for token, i in spec["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_size = np.zeros(max(ranks.values()) + 1, np.int64)
        self.a_size[list(ranks.values())] = [len(token) for token in ranks]
        self.b_bytes = [self._piece(i) for i in range(self.b.vocab_size())]
        self.b_size = np.array([len(piece) for piece in self.b_bytes], np.int64)
        self.digits, self.lengths = _decimals(max(len(self.a_size), len(self.b_size)))

    def _piece(self, i: int) -> bytes:
        piece = self.b.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The ids of each text under A and B; none if either doesn't give back the text."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1), strict=True):
            spaced = " " + text
            a = self.a.encode_ordinary(spaced) if text else []
            raw = spaced.encode()
            same = text and self.a.decode_bytes(a) == raw and b"".join(map(self.b_bytes.__getitem__, b)) == raw
            yield (np.array(a, np.int64), np.array(b, np.int64)) if same else (np.zeros(0, np.int64), np.zeros(0, np.int64))

    def groups(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many A tokens and how many B tokens lie up to the end of each group."""
        at_a = dict(zip(np.cumsum(self.a_size[a]).tolist(), range(1, len(a) + 1), strict=True))
        at_b = dict(zip(np.cumsum(self.b_size[b]).tolist(), range(1, len(b) + 1), strict=True))
        common = sorted(at_a.keys() & at_b.keys())
        return np.array([at_a[end] for end in common], np.int64), np.array([at_b[end] for end in common], np.int64)

    def links(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """All overlapping token pairs in text order, as ``a id << 32 | b id``.

        No two tokens of a group end together before its end, so each end begins
        one more link.
        """
        ends_a, ends_b = np.cumsum(self.a_size[a]), np.cumsum(self.b_size[b])
        ends = np.union1d(ends_a, ends_b)
        return a[np.searchsorted(ends_a, ends)] << 32 | b[np.searchsorted(ends_b, ends)]

    def group_text(self, a: np.ndarray, b: np.ndarray, to_a: np.ndarray, to_b: np.ndarray) -> bytes:
        """The groups in writing, such as ``a1,a2|b1;a3|b2,b3``."""
        in_a, in_b = np.diff(to_a, prepend=0), np.diff(to_b, prepend=0)
        # Where each token stands when the groups' A and B tokens alternate.
        place_a = np.arange(len(a)) + np.repeat(to_b - in_b, in_a)
        place_b = np.arange(len(b)) + np.repeat(to_a, in_b)
        ids = np.empty(len(a) + len(b), np.int64)
        ids[place_a], ids[place_b] = a, b
        marks = np.full(len(ids), ord(","), np.uint8)
        marks[place_a[to_a - 1]], marks[place_b[to_b - 1]] = ord("|"), ord(";")
        letters, lengths = self.digits[ids], self.lengths[ids]
        letters[np.arange(len(ids)), lengths] = marks
        return letters[letters > 0].tobytes()[:-1]


def _aligned(docs: DataFrame, byte_name: str, piece_name: str) -> DataFrame:
    """A row per document with its sizes and its packed links, and a row per chunk with its id pairs."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(SparkFiles.get(byte_name), SparkFiles.get(piece_name))
        chunk = TaskContext.get().partitionId() << 32
        rows, found, size = [], [], 0

        def finished() -> pa.RecordBatch:
            pairs, slot = np.unique(np.concatenate([keys for keys, _ in found]), return_inverse=True)
            held = np.bincount(slot, minlength=len(pairs))
            cuts = np.cumsum([len(keys) for keys, _ in found])[:-1]
            packed = [pa.compress(np.concatenate([s, times]).astype(np.int32).tobytes(), codec="zstd", asbytes=True) for s, (_, times) in zip(np.split(slot, cuts), found, strict=True)]
            table = [(chunk, *row, links, None, None) for row, links in zip(rows, packed, strict=True)]
            table.append((chunk, *[None] * 8, pairs, held))
            types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
            names = [field.split()[0] for field in _SCHEMA.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*table, strict=True), types, strict=True)], names)

        for ids, texts in _portions(batches):
            for doc_id, (a, b) in zip(ids, aligner.encode(texts), strict=True):
                if len(a):
                    to_a, to_b = aligner.groups(a, b)
                    links = aligner.links(a, b)
                    digest = hashlib.sha256(aligner.group_text(a, b, to_a, to_b)).hexdigest()
                    found.append(np.unique(links, return_counts=True))
                    rows.append((doc_id, len(a), len(b), len(to_a), len(links), len(found[-1][0]), digest))
                    size += len(links)
                else:
                    found.append((np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    rows.append((doc_id, 0, 0, 0, 0, 0, ""))
                if size >= CHUNK_LINKS or len(rows) >= CHUNK_DOCS:
                    yield finished()
                    chunk, rows, found, size = chunk + 1, [], [], 0
        if rows:
            yield finished()

    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(run, _SCHEMA)


def _portions(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int], list[str]]]:
    """Ids and texts of about ``WORK_CHARS`` characters at a time."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
            ids.append(doc_id.as_py())
            texts.append(text.as_py())
            size += len(texts[-1])
            if size >= WORK_CHARS:
                yield ids, texts
                ids, texts, size = [], [], 0
        if ids:
            yield ids, texts


def align_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token groups and links of ``docs`` (``doc_id``, ``text``) under two vocabularies.

    The files are paths on the machine that starts the job; Spark hands them to
    every executor. Returns one row per input row: ``doc_id``; ``n_a``, ``n_b``,
    ``n_groups`` and ``n_links``; ``n_best``, the links whose id pair stands in
    more documents than any other pair of its A id (or as many); ``count_sum``,
    over all links the documents that hold the pair linked; and
    ``groups_sha256``, the digest of the groups in writing. A text that is null,
    empty or not given back by both tokenizers has no tokens: zeros and an empty
    digest. Rows count as documents of their own, whatever their ids.
    """
    for file in (byte_file, piece_file):
        docs.sparkSession.sparkContext.addFile(file)
    aligned = materialize(_aligned(docs, os.path.basename(byte_file), os.path.basename(piece_file)))
    pairs = aligned.where("pairs is not null").select("chunk", F.posexplode(F.arrays_zip("pairs", "held")).alias("slot", "p"))
    pairs = pairs.select("chunk", "slot", F.col("p.pairs").alias("pair"), F.col("p.held").alias("held"))
    counts = pairs.groupBy("pair").agg(F.sum("held").alias("documents"))
    a_id = F.shiftright("pair", 32)
    highest = counts.groupBy(a_id.alias("a_id")).agg(F.max("documents").alias("highest"))
    judged = counts.withColumn("a_id", a_id).join(highest, "a_id").select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    answers = pairs.join(judged, "pair").select(F.col("chunk").alias("for_chunk"), "slot", "documents", "best")

    def look_up(docs: pa.Table, answers: pa.Table) -> pa.Table:
        order = np.argsort(answers.column("slot").to_numpy())
        documents = answers.column("documents").to_numpy()[order]
        best = answers.column("best").to_numpy()[order]
        n_best, count_sum = [], []
        for packed, size in zip(docs.column("links"), docs.column("n_unique").to_pylist(), strict=True):
            slots, times = np.frombuffer(pa.decompress(packed.as_py(), 8 * size, codec="zstd", asbytes=True), np.int32).reshape(2, size)
            n_best.append(int(times[best[slots]].sum()))
            count_sum.append(int((documents[slots] * times).sum()))
        return docs.drop_columns(["chunk", "links", "n_unique"]).append_column("n_best", pa.array(n_best, pa.int64())).append_column("count_sum", pa.array(count_sum, pa.int64()))

    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
    rows = aligned.where("pairs is null").select("chunk", "links", "n_unique", *names)
    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, n_best long, count_sum long"
    return rows.groupBy("chunk").cogroup(answers.groupBy("for_chunk")).applyInArrow(look_up, schema)


def aligned_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut every document."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokens(table_scan(spark, source_dir, "documents"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
