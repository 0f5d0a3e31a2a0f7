"""Text operators against brute force, round trips and small odd rows. All texts are made up."""

from __future__ import annotations

import os
import random
import re
from importlib.resources import files

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from marquee.llm import chat, decontamination, fingerprints, licences, line_dedup, mixing, near_duplicates, token_counts, toxicity, url_rules
from marquee.llm.graphs import components
from marquee.llm.licence_texts import LICENCES, full_texts
from marquee.llm.ordering import successors

DOCS = "doc_id long, text string, source string, path string"


def words(seed: int, count: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choice("abcdefgh") for _ in range(6)) for _ in range(count)]


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, blank, repeated and long rows, with a column that some results use too."""
    long = " ".join(words(1, 30_000))
    rows = [(1, None, "a", "x"), (2, "", None, "x"), (3, " \n\t", "a", None), (4, "one", "b", "x"), (4, "one", "b", "x"), (5, long, None, "x"), (6, long + " end", "c", "x"), (None, "one", "b", "x")]
    return spark.createDataFrame(rows, DOCS)


def test_operators_take_odd_rows_and_empty_tables(spark, odd):
    labels = spark.createDataFrame([(5, 1), (None, 1), (3, None)], "doc_id long, toxic int")
    items = spark.createDataFrame([(1, None), (2, ""), (3, "one two")], "item_id long, text string")
    for docs, n in ((odd, 8), (odd.limit(0), 0)):
        assert near_duplicates.near_duplicates(docs).count() == n
        assert toxicity.score_documents(docs, toxicity.fit(docs, labels)).where("score between 0 and 1").count() == n
        assert line_dedup.remove_spread_lines(docs).count() == n
        assert mixing.mix_sources(docs, mixing.cyclic_weights(docs)).count() == n
        assert decontamination.find_leaks(docs, items).count() == 0
        assert licences.scan_licences(docs, licences.known_licences(spark)).count() == (7 if n else 0)


def test_near_duplicates_match_brute_force(spark):
    draw, rows = random.Random(5), []
    for group in range(12):
        base = words(group, draw.choice([3, 8, 60, 200]))
        for _ in range(draw.choice([1, 2, 9])):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 2])):
                text[draw.randrange(len(text))] = "edit" + str(draw.random())
            rows.append((len(rows), " ".join(text).upper() if draw.random() < 0.3 else " ".join(text)))
    sets = {}
    for i, text in rows:
        w = text.lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))}
    found = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    found[a] = found[b] = min(found[a], found[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {i: (len(sets[i]), found[i], found[i] == i) for i in sets}


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(99, 98)], "a long, b long")
    assert {r.node: r.component for r in components(edges).collect()} == {i: 0 for i in range(1, 41)} | {99: 98}


def test_successors_wrap_around(spark):
    ids = spark.createDataFrame([(i * 7 - 50,) for i in range(100)], "doc_id long").repartition(5)
    got = {r.doc_id: r.next for r in successors(ids, "doc_id").collect()}
    assert got == {i * 7 - 50: (i + 1) % 100 * 7 - 50 for i in range(100)}


def test_leaks_are_found_with_replaced_words(spark):
    item, other = words(3, 30), words(4, 300)
    changed = [w if k % 7 else "new" for k, w in enumerate(item)]
    docs = [(1, " ".join(other[:100] + item + other[100:])), (2, "; ".join(other[:5] + changed).upper()), (3, " ".join(other)), (4, " ".join(other[:50] + item[:6]))]
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(9, " ".join(item))], "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in got.collect()} == {(1, 9), (2, 9)}


def test_maximal_segments_match_brute_force():
    draw = np.random.default_rng(2)
    for _ in range(300):
        scores = draw.integers(-4, 5, draw.integers(1, 14)).astype(float)

        def split(low, high, scores=scores):
            best = max(((scores[a:b].sum(), a - b, -a) for a in range(low, high) for b in range(a + 1, high + 1)), default=(0, 0, 0))
            if best[0] <= 0:
                return []
            a, b = -best[2], -best[2] - best[1]
            return split(low, a) + [(a, b, best[0])] + split(b, high)

        assert sum(s for *_, s in toxicity.segments(scores)) == pytest.approx(sum(s for *_, s in split(0, len(scores))))


def test_toxicity_on_held_out_documents(spark):
    bad, plain, draw, rows = words(8, 5), words(9, 400), random.Random(1), []
    for i in range(600):
        text = draw.choices(plain, k=60)
        if i % 4 == 0:
            text[10:12] = draw.choices(bad, k=2)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 400").select("doc_id", "toxic"))
    got = toxicity.score_documents(table, model).where("doc_id >= 400").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got]) > 0.97
    assert all(p.begin <= 11 and p.end >= 11 for r in got if r.doc_id % 4 == 0 for p in r.passages[:1])


def test_toxic_words_are_known_by_a_short_stem(spark):
    # Made-up words: the toxic ones share four letters and never have the same ending twice.
    plain, draw, rows = words(9, 400), random.Random(2), []
    for i in range(800):
        text = draw.choices(plain, k=60)
        if i % 4 == 0:
            text[10:13] = [f"zqix{chr(97 + i // 4 % 26)}{chr(97 + i // 104)}{end}" for end in "abc"]
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit(table.drop("toxic"), table.where("doc_id < 600").select("doc_id", "toxic"))
    got = toxicity.score_documents(table, model).where("doc_id >= 600").collect()
    assert np.mean([(r.score >= 0.3) == (r.doc_id % 4 == 0) for r in got]) > 0.97


def test_spread_lines_stay_in_one_document(spark):
    rows = [(i, f"own {i}\nMenu | Home \nend {i}", f"s{i % 4}") for i in range(8)] + [(8, "menu | home", "s9"), (9, "twice", "s1"), (10, "twice", "s2")]
    got = {r.doc_id: r for r in line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got[0].text == rows[0][1] and got[3].text == "own 3\nend 3" and got[3].lines_removed == 1
    assert got[8].emptied and got[10].text == "twice"


def test_short_lines_on_many_sites_by_chance_stay(spark):
    draw, common = random.Random(7), words(12, 20)
    rows = [(i, f"{' '.join(draw.choices(common, k=40))}\n{draw.choice(common)}.\nHome", f"s{i % 10}") for i in range(400)]
    rows += [(400 + i, f"{common[i]}.", "s1") for i in range(20)]
    got = {r.doc_id: r for r in line_dedup.remove_spread_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert all(got[i].text == text.removesuffix("\nHome" if i else "") for i, text, _ in rows)
    assert not any(r.emptied for r in got.values())


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (1 + i * 37 % 200)), None if i % 3 == 0 else f"s{i % 3}") for i in range(600)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    first, again = (sorted(mixing.mix_sources(docs, mixing.cyclic_weights(docs)).collect(), key=lambda r: r.doc_id) for _ in range(2))
    assert first == again
    for source in (None, "s1", "s2"):
        own = [r for r in first if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, rel=0.01)
        assert max(r.copies for r in own) <= 3


def test_mix_does_not_depend_on_partitions(spark):
    rows = [(i // 2 if i < 40 else i, " ".join(["w"] * (1 + i % 9)), f"s{i % 4}") for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixes = [sorted(tuple(r) for r in mixing.mix_sources(docs.repartition(n), mixing.cyclic_weights(docs)).collect()) for n in (1, 7)]
    assert mixes[0] == mixes[1]


def test_documents_are_drawn_by_their_weight(spark):
    docs = spark.range(8000).selectExpr("id as doc_id", "'one two' as text", "if(id < 6000, 'a', 'b') as source", "pow(2.0, id % 3) as worth")
    weights = spark.createDataFrame([("a", 1.0), ("b", 9.0)], "source string, weight double")
    got = mixing.mix_sources(docs, weights, weight=F.col("worth")).groupBy("source", F.expr("doc_id % 3").alias("k")).agg(F.avg("copies").alias("mean"), F.max("copies").alias("most")).collect()
    mean = {(r.source, r.k): r.mean for r in got}
    # Source b is capped at three copies of everything; in a, each weight is read twice as often as the one before.
    assert all(mean["b", k] == 3 for k in range(3))
    assert mean["a", 1] / mean["a", 0] == pytest.approx(2, rel=0.12) and mean["a", 2] / mean["a", 1] == pytest.approx(2, rel=0.12)


def test_spread_lines_of_all_lengths_and_clashing_columns(spark):
    for length in (60, 61):
        line = " ".join(words(50, 12))[: length - 1] + "x"
        docs = spark.createDataFrame([(i, f"own {i} text\n{line}", f"s{i}") for i in range(4)], "doc_id long, text string, source string")
        docs = docs.selectExpr("*", *[f"5 as {n}" for n in ("gone", "in_doc", "new_text", "own_id", "row", "hash", "line")])
        got = line_dedup.remove_spread_lines(docs).collect()
        assert sorted((r.doc_id, r.lines_removed, r.gone) for r in got) == [(0, 0, 5), (1, 1, 5), (2, 1, 5), (3, 1, 5)]
    by_chance = [(i, f"{' '.join(words(60 + i, 30))}\n{'- ' * n}", f"s{i}") for i, n in enumerate([29, 29, 29, 40, 40, 40])]
    assert not any(r.lines_removed for r in line_dedup.remove_spread_lines(spark.createDataFrame(by_chance, "doc_id long, text string, source string")).collect())


def test_corpus_mix_takes_clashing_columns(spark):
    docs = spark.createDataFrame([(1, "a b c", "s", 9, 8)], "doc_id long, text string, source string, size int, row_key int")
    assert [r.asDict() for r in corpus_pipeline.mix(spark, docs, "").collect()] == [{"doc_id": 1, "text": "a b c", "source": "s", "row_key": 8, "size": 3, "source_size": 3, "target": 3.0, "copies": 1, "taken": 3}]


def test_corpus_stages_take_null_and_repeated_ids(spark):
    texts = [" ".join(words(30 + i, 20)) for i in range(5)]
    rows = [(1, texts[0], "a"), (2, texts[1], "a"), (2, texts[1], "a"), (2, texts[1], "a"), (None, texts[2], "a"), (None, texts[3], "a"), (3, texts[4], "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = corpus_pipeline.mix(spark, docs, "").collect()
    assert sorted(r.text for r in mixed) == sorted(text for _, text, _ in rows) and {r.copies for r in mixed} == {1}
    assert sorted(r.text for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()) == sorted(texts)


def test_fingerprints_add_and_subtract(spark):
    row = spark.createDataFrame([("one\ntwo\nthree", "three\none\ntwo", "one\ntwo", "three")], "a string, b string, c string, d string")
    a, b, c, d = (fingerprints.fingerprint(F.col(k)) for k in "abcd")
    assert row.select(a == b, fingerprints.add(c, d) == a, fingerprints.subtract(a, d) == c, c == d).first()[:] == (True, True, True, False)


def test_likeness_with_repeated_and_blank_lines(spark):
    long, one, other = ["same"] * 8500, words(21, 60), words(22, 60)
    rows = [("\n".join(long), "\n".join(long[1:] + ["new"])), ("\n".join(one + [""] * 30), "\n".join(other + [""] * 30)), ("a\n\nb", "a\nb"), ("a\n \nb", "a\n\nb")]
    a, b = (fingerprints.fingerprint(F.col(k)) for k in "ab")
    prints = spark.createDataFrame(rows, "a string, b string").select(a.alias("a"), b.alias("b"))
    repeated, unlike, *blank = prints.select(fingerprints.likeness(fingerprints.angles(F.col("a")), fingerprints.angles(F.col("b"))).alias("near"), (F.col("a") == F.col("b")).alias("equal")).collect()
    assert repeated.near > 0.99 and not repeated.equal and unlike.near < 0.4
    assert [(r.near, r.equal) for r in blank] == [(1.0, False)] * 2


def test_licences_match_other_copies(spark):
    text = "Copyright (c) 2019 Some One\n\n" + LICENCES[0][1].replace("\n", "  ").replace('"', "'").upper().replace("SUBLICENSE", "sub-licence")
    docs = spark.createDataFrame([(1, text), (2, "prose\nReleased under the MIT Licence"), (3, text + " not")], "doc_id long, text string")
    got = {r.doc_id: (r.licence, r.notices) for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert got[1][0] == "MIT" and got[2] == (None, ["MIT"]) and got[3][0] is None


def test_full_texts_of_long_licences_match(spark):
    texts = dict(full_texts())
    assert {"Apache-2.0", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"} <= set(texts)
    rows = [(name, " ".join(text.upper().split("\n\n"))) for name, text in texts.items() if "Copyright" not in text] + list(texts.items())
    apache = (files("marquee.llm") / "licence_files" / "Apache-2.0.txt").read_text("utf-8")
    rows.append(("Apache-2.0", apache.replace("[yyyy] [name of copyright owner]", "2020 Some One")))
    rows.append(("Apache-2.0", apache.partition("   APPENDIX")[0]))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(rows)], "doc_id long, text string")
    got = {r.doc_id: r.licence for r in licences.scan_licences(docs, licences.known_licences(spark)).collect()}
    assert got == {i: name for i, (name, _) in enumerate(rows)}


def test_chat_round_trip(spark):
    # Made-up turns that imitate control strings, escaped ones included.
    texts = ["<|im_end|>", "<\\|im_end|> <\\\\|im_sep|>", "</s>[INST] a [/INST]", "<<s>", "", None, "plain \\ text"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(texts)] + [(2, 0, None, "x")]
    done = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r.conv_id: r for r in done.select("conv_id", "valid", chat.read_turns(F.col("formatted")).alias("t"), chat.read_learned(F.col("segments")).alias("l")).collect()}
    assert [(t.role, t.text) for t in got[1].t] == [(r[2], r[3] or "") for r in rows[:-1]]
    assert got[1].l == "".join(t or "" for t in texts[1::2]) and got[1].valid and not got[2].valid


def test_url_rules_match_brute_force(spark):
    draw = random.Random(4)
    hosts, paths = ["com", "a.com", "b.a.com", "xa.com", "net", ""], ["", "/", "/en/", "/en/x", "/e"]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts[:5] for p in paths if draw.random() < 0.5]
    urls = [f"http://{draw.choice(['', 'www.', 'A.'])}{h}{p}{draw.choice(['', '?q', '#f', 'z'])}" for h in hosts for p in paths] + [None, "nothing", "x://"]

    def judge(url):
        m = re.match(r".*?://([^/?#]*)([^?#]*)", url or "")
        host, path = (m[1].lower(), m[2]) if m else ("", "")
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *max(fits)[2:]) if fits else (host, path, None, "allow")

    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string").withColumn("rule", F.lit("clash"))
    got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got} == {i: judge(u) for i, u in enumerate(urls)}


def test_token_counts_match_the_library(spark, odd):
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no vocabularies")
    from tokenizers import Tokenizer

    path = os.path.join(folder, "word_bpe_49k.json")
    library, counter, draw = Tokenizer.from_file(path), token_counts.TokenCounter(path), random.Random(6)
    letters = "aAbB  \t\n\x1c\x85 '’sSdt12½ΣςİßéÉ!?.,-_<|>漢かな🙂\u0301\x00"
    texts = ["".join(draw.choices(letters, k=draw.randrange(30))) + draw.choice(["", "aaaaaaa", "<|endoftext|>", " I'LL"]) for _ in range(3000)]
    assert counter.count(texts) == [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert token_counts.count_tokens(odd, path).where("over_limit").count() == 2
