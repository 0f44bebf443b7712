"""Corpus operators on small tables, against brute force, round trips and libraries.

All texts, pages and credentials here are made up for the tests.
"""

import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ludoscope.llm import (credentials, jaccard, language, mixing, pieces, quality,
                           token_counts, topk, warc)
from ludoscope.llm.components import connected_components

DOCS = "doc_id long, text string, lang string, source string, shard string, size string"


def documents(spark, texts, sources=None):
    """Documents with extra columns whose names clash with those that operators add."""
    return spark.createDataFrame(
        [(i, t, "en", sources[i] if sources else "s", "x", "y") for i, t in enumerate(texts)], DOCS)


def random_words(rng, n, vocabulary=400):
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def test_word_hashes_match_split():
    text = "\x1fa b c  \tDé\n" + "x" * 70_000 + " a" * 40_000
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    hashes = quality.word_hashes(text.encode())
    assert len(hashes) == len(words)
    assert len(set(hashes.tolist())) == len(set(words))
    assert not len(quality.word_hashes(b" \n"))


def test_mix_meets_targets(spark):
    sizes = [10, 20, 30, 0, 5, 5, 5, 400, 7, 7]
    sources = ["a", "a", "b", "b", None, None, None, "c", "d", "d"]
    docs = documents(spark, [None] * 10, sources).withColumn(
        "n", F.get(F.array(*map(F.lit, sizes)), F.col("doc_id").cast("int")))
    rows = mixing.mix_sources(docs, F.col("n")).collect()
    assert len(rows) == 10 and all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    for source in set(sources):
        own = [r for r in rows if r["source"] == source]
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= len(own)
    assert sum({r["source"]: r["target"] for r in rows}.values()) == pytest.approx(sum(sizes))
    assert mixing.mix_sources(docs.limit(0), F.col("n")).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng, texts = random.Random(7), [None, "", " \n", "one two", "ONE  two", "É x", "é x"]
    for length in (6, 15, 30, 60, 150, 400):
        for _ in range(4):
            base = random_words(rng, length)
            for edits in (0, 0, 1, 1, 2, 3, length // 20, length // 12):
                copy = list(base)
                for _ in range(edits):
                    copy[rng.randrange(len(copy))] = "new" + str(rng.random())
                texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        sets.append({tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    rows = jaccard.link_similar(documents(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == dict(enumerate(group))
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {i: len(s) for i, s in enumerate(sets)}


def test_connected_components(spark):
    ids = random.Random(2).sample(range(10**6), 60)
    path, star = ids[:30], ids[30:]
    links = [*zip(path, path[1:]), *((star[0], leaf) for leaf in star[1:]), (star[0], star[0])]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    groups = {r["node"]: r["component"] for r in found}
    assert len(found) == 60 and set(groups) == set(ids)
    assert len({groups[i] for i in path}) == len({groups[i] for i in star}) == 1
    assert groups[path[0]] != groups[star[0]]


def test_near_duplicates_with_repeated_and_missing_ids(spark):
    rng = random.Random(5)
    one, two = (random_words(rng, 60) for _ in range(2))
    near = lambda words: " ".join([*words[:-1], "end"])
    rows = [(7, " ".join(one)), (7, " ".join(two)), (3, near(one)), (None, near(two)), (7, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard.link_similar(docs).collect()
    assert sorted((r["doc_id"] or 0, r["n_shingles"], r["component_id"]) for r in found) == [
        (0, 56, 7), (3, 56, 3), (7, 0, 7), (7, 56, 3), (7, 56, 7)]


def test_pipeline_keeps_every_row_with_its_own_text(spark):
    rng = random.Random(6)
    one, two, three = (" ".join(random_words(rng, 40)) for _ in range(3))
    secret = "token = 'q8Zk3LmP0xYt7RwB'"
    rows = [(7, one), (7, one), (7, two), (2, one + " more"), (None, f"{three} {secret}")]
    docs = spark.createDataFrame([(i, t, "en", "s") for i, t in rows],
                                 "doc_id long, text string, lang string, source string")
    kept = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert {(r["doc_id"], r["text"]) for r in kept.collect()} == {rows[2], rows[3], rows[4]}
    masked = corpus_pipeline.mask_secrets(spark, kept, "")
    assert [r["text"] for r in masked.where("doc_id is null").collect()] == [
        f"{three} token = '[credential]'"]
    mixed = corpus_pipeline.mix_sources(spark, masked, "")
    assert mixed.columns == docs.columns and mixed.count() == 3
    assert corpus_pipeline.mix_sources(spark, docs.limit(0), "").count() == 0


def test_credentials_and_masks(spark):
    shared, own = "AKIA" + "EXAMPLE" * 3, "deadbeefcafe0123456789"
    texts = [f"é key {shared}"] * 4 + [f"api_key = '{own}' token: short", None, ""]
    docs = documents(spark, texts, ["a", "b", "c", "d", "a", "a", None])
    spans = credentials.find_credentials(docs)
    found = {r["doc_id"]: [(s["kind"], s["start"], s["end"], s["live"]) for s in r["spans"]]
             for r in spans.collect()}
    assert found[0] == [(1, 6, 6 + len(shared), False)]
    assert found[4] == [(0, 0, 11 + len(own), True), (2, 11, 11 + len(own), True)]
    assert found[5] == found[6] == []
    masked = {r["doc_id"]: r["text"] for r in credentials.mask_credentials(docs, spans).collect()}
    assert masked[4] == "api_key = '[credential]' token: short"
    assert masked[0] == texts[0] and masked[5] is None


def test_running_sums(spark):
    row = spark.range(1).select(credentials.running_sums(
        F.sequence(F.lit(1), F.lit(2500))).alias("s")).first()
    assert row["s"] == np.cumsum(range(1, 2501)).tolist()


def test_pieces_match_library(spark):
    with open(pieces.default_model(), "rb") as file:
        encoder = pieces.PieceEncoder(file.read())
    texts = ["", " ", "a  b", "日本 \U0001F600\x00", "▁x y", "word " * 50, "é" * 5000]
    for text, (ids, starts, ends) in zip(texts, encoder.encode(texts)):
        assert ids.tolist() == encoder.library.encode(text, add_eos=True)
        assert ends[-1] == len(text.encode()) and (starts[1:] == ends[:-1]).all()
    rows = pieces.encode_documents(documents(spark, texts + [None])).collect()
    assert [r["decoded"] for r in rows][:4] == texts[:4] and rows[-1]["ids"] == [encoder.end]


def test_line_tokens_add_up(spark):
    texts = ["one\ntwo three\n\n\nfour", None, "", "a\n"]
    rows = token_counts.count_line_tokens(documents(spark, texts)).collect()
    with open(token_counts.default_ranks(), "rb") as file:
        encoding, _, _ = token_counts.load_encoding(file.read())
    for i, text in enumerate(texts):
        own = [r for r in rows if r["doc_id"] == i]
        assert sum(r["n_tokens"] for r in own) == len(encoding.encode_ordinary(text or ""))
        assert own[-1]["end"] == len(text or "")
    assert token_counts.attribute_tokens(np.array([4]), np.array([1, 4])).tolist() == [0, 1]
    assert token_counts.attribute_tokens(np.array([4]), np.array([2, 4])).tolist() == [1, 0]


def test_top_k_matches_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = [rng.integers(-3, 3, 8).astype(float).tolist() for _ in range(250)]
    rows = [(i, v) for i, v in enumerate(vectors)] + [(300, None), (400, [float("nan")] * 8), (None, vectors[0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3)
    got = topk.search_top_k(df, lambda ids: ids % 100 == 0, scale=1.0).collect()
    for query in (0, 100, 200):
        scores = sorted((-int(np.dot(vectors[query], v)), i) for i, v in enumerate(vectors) if i != query)
        own = sorted((r["rank"], r["vec_id"], r["score"]) for r in got if r["query_id"] == query)
        assert own == [(k + 1, i, -s) for k, (s, i) in enumerate(scores[:10])]
    assert len(got) == 30


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/ b", "same"), (5, None, "same"), (3, "u", "é\r\n\r\nx"), (4, "u", None),
             (9, "u", "")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    records = warc.write_monolithic(df, scratch)
    rows = {r["page_id"]: r for r in warc.read_archives(
        warc.normalise(records, warc.find_revisits(records))).collect()}
    assert {i: r["refers_to"] for i, r in rows.items()} == {1: 5, 5: None, 3: None, 4: 9, 9: None}
    assert bytes(rows[3]["payload"]).decode() == pages[2][2]
    assert rows[1]["payload_bytes"] == 4 and rows[1]["record_type"] == "revisit"
    assert rows[1]["payload_digest"] == warc.payload_digest(b"same")


def test_example_copied_within_one_source_is_not_live(spark):
    """The keys are made up for the test."""
    example, leaked = "aB3dE5gH7jK9mN1pQ3sT5v", "zY8xW6vU4tS2rQ9pO7nM5l"
    docs = documents(spark, [f"use {example} here, copy {i}" for i in range(50)]
                     + [f"ours is {leaked}", f"again {leaked}", f"token = {example}"])
    spans = {r["doc_id"]: r["spans"] for r in credentials.find_credentials(docs).collect()}
    assert not any(spans[i] for i in range(50))
    assert all(s["live"] and s["value"] == leaked for i in (50, 51) for s in spans[i])
    assert spans[50] and spans[51] and [s["live"] for s in spans[52]] == [False]


def test_quality_counts_and_bound():
    line = "a b c d e f g h"
    assert quality.measure_text(f"{line}\n{line}\n\n# é") == (18, 18, 1, 1, 16)
    assert quality.measure_text(None) == (0, 0, 0, 0, 0)
    assert quality.binomial_tail(2, 10, 0.5) == pytest.approx(56 / 1024)
    steps = np.arange(5)
    assert quality.choose_cutoff(steps, np.array([5000, 0, 0, 0, 0]), np.array([0, 0, 0, 9, 9]),
                                 0.01, 0.01) == 2
    assert quality.choose_cutoff(steps, np.array([5, 0, 0, 0, 0]), np.array([0, 0, 0, 9, 9]),
                                 0.01, 0.01) is None


def test_quality_rules_reach_strata_with_few_labels(spark):
    """Made-up counts: bad documents are full of symbols, good ones have none."""
    rows, labels = [], []
    for lang, n_good in (("en", 260), ("fr", 240), ("de", 20), (None, 0)):
        for i in range(n_good + 150):
            bad = i % 10 == 0
            rows.append((len(rows), lang, 100, 500, 50 * bad, 0, 0))
            if i < n_good:
                labels.append((len(rows) - 1, int(not bad)))
    measured = spark.createDataFrame(
        rows, "doc_id long, lang string, " + ", ".join(f"{f} long" for f in quality.FEATURES))
    labels = spark.createDataFrame(labels, "doc_id long, quality int")
    judged = quality.judge_documents(measured, labels).collect()
    assert len(judged) == len(rows)
    assert all(r["kept"] == (r["n_symbols"] == 0) for r in judged)
    only_labelled = measured.join(labels, "doc_id", "left_semi").where("lang != 'de'")
    judged = quality.judge_documents(only_labelled, labels, risk=0.05).collect()
    assert all(r["kept"] == (r["n_symbols"] == 0) for r in judged)
    assert all(r["kept"] for r in quality.judge_documents(measured, labels.limit(0)).collect())


def test_language_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = language.learn_languages(docs.where(~held_out), per_language=30)
    rows = language.predict_languages(docs.where(held_out), model).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    assert language.predict_texts(model, [None, "12 !"]) == [("und", 0.0)] * 2
    assert language.predict_texts(language.train([], []), ["word"]) == [("und", 0.0)]


def test_language_of_long_texts_is_learned(spark):
    """Made-up texts: one language occurs only in texts beyond the bound."""
    short, long = "the cat sat on the mat and ate. ", "der Hund lief durch den Wald nach Haus. "
    docs = spark.createDataFrame(
        [(i, short * 20, "en") for i in range(8)] + [(8 + i, long * 100, "de") for i in range(8)],
        "doc_id long, text string, lang string")
    sample = language.sample_labelled(docs, 60, 1000, "doc_id").collect()
    assert len(sample) == 16 and max(len(r["text"]) for r in sample) <= 1000
    model = language.learn_languages(docs, longest=1000)
    assert [x for x, _ in language.predict_texts(model, [short, long])] == ["en", "de"]


def test_texts_are_predicted_once_if_filtered_by_language(spark, capsys):
    docs = documents(spark, ["some words", "einige Worte"])
    model = language.train(["some words", "einige Worte"], ["en", "de"])
    found = language.predict_languages(docs, model).where("lang_pred != 'und'").withColumn("lang", F.col("lang_pred"))
    found.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert found.count() == 2


def test_pipeline_needs_a_labelled_text(spark):
    docs = documents(spark, ["some words"]).withColumn("lang", F.lit(None).cast("string"))
    with pytest.raises(ValueError, match="language"):
        corpus_pipeline.keep_identified(spark, docs, "")
    assert corpus_pipeline.keep_identified(spark, docs.limit(0), "").count() == 0


def test_chain_matches_enumeration():
    rng = np.random.default_rng(0)
    scores, first, change = rng.normal(size=(5, 2)), rng.normal(size=2), rng.normal(size=(2, 2))
    begins = np.array([True, False, False, True, False])
    weights = np.zeros((5, 2))
    for path in np.ndindex(*[2] * 5):
        total = sum(scores[t, s] + (first[s] if begins[t] else change[path[t - 1], s])
                    for t, s in enumerate(path))
        weights[range(5), path] += np.exp(total)
    chance, _ = language.run_chain(scores, first, change, begins)
    assert np.allclose(chance, weights / weights.sum(1, keepdims=True))
