"""Token alignment against a walk over both token lists."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import pytest
import sentencepiece
import tokenizers

from marquee.llm import alignment
from marquee.llm.alignment import align_tokens
from marquee.llm.token_counts import byte_letters

COLUMNS = ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum")


@pytest.fixture(scope="module")
def files():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder with vocabularies")
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def walk(docs, files):
    """The expected rows, from the vocabularies' own libraries and one step per token."""
    first = tokenizers.Tokenizer.from_file(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=files[1])
    values = {letter: byte for byte, letter in enumerate(byte_letters())}

    def piece(i):
        text = second.id_to_piece(i)
        return bytes([int(text[3:5], 16)]) if re.fullmatch("<0x..>", text) else text.replace("▁", " ").encode()

    rows, held = [], Counter()
    for doc in docs:
        text = doc.text or ""
        a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
        bytes_a, bytes_b = [bytes(values[c] for c in first.id_to_token(i)) for i in a], [piece(i) for i in b]
        if not text or not b"".join(bytes_a) == b"".join(bytes_b) == (" " + text).encode():
            rows.append((doc.doc_id, 0, 0, 0, [], ""))
            continue
        links, groups, i, j, end_a, end_b = [], [([], [])], -1, -1, 0, 0
        while i + 1 < len(a) or j + 1 < len(b):
            step_a, step_b = end_a <= end_b, end_b <= end_a
            if step_a and step_b and links:
                groups.append(([], []))
            if step_a:
                i += 1
                end_a += len(bytes_a[i])
                groups[-1][0].append(str(a[i]))
            if step_b:
                j += 1
                end_b += len(bytes_b[j])
                groups[-1][1].append(str(b[j]))
            links.append((a[i], b[j]))
        held.update(set(links))
        written = ";".join(f"{','.join(x)}|{','.join(y)}" for x, y in groups)
        rows.append((doc.doc_id, len(a), len(b), len(groups), links, sha256(written.encode()).hexdigest()))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    return sorted(((*row[:4], len(row[4]), row[5], sum(held[p] == best[p[0]] for p in row[4]), sum(held[p] for p in row[4])) for row in rows), key=str)


def found(df, files):
    return sorted((tuple(r[c] for c in COLUMNS) for r in align_tokens(df, *files).collect()), key=str)


def test_odd_texts(spark, files):
    # Made-up texts: blanks, special strings, characters outside both vocabularies.
    texts = ["", None, "a", "a", " lead  two  ", "ﬁ ½ é 中文▁x", "<|endoftext|> </s> <0x41>", "\n\n\t tab\r\n", "ab" * 50_000, "\x00 nul", "😀🏽 don't", " " * 9000 + "x"]
    df = spark.createDataFrame([(None if k == 2 else k // 2, t) for k, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert found(df.selectExpr("*", "1 as chunk", "2 as pair", "3 as links"), files) == walk(df.collect(), files)
    assert align_tokens(df.limit(0), *files).count() == 0


def test_documents_in_many_chunks(spark, data_root, files, monkeypatch):
    monkeypatch.setattr(alignment, "CHUNK_LINKS", 5000)
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet")
    assert found(docs, files) == walk(docs.collect(), files)
