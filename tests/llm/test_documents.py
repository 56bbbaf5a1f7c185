"""Operators on documents against plain-Python versions, and on odd and empty tables."""

import os
import zlib

import numpy as np
import pytest
from corpus_rows import COLUMNS, ODD_DOCUMENTS, plain_words, random_documents, similar_classes
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trajframe.llm import decontaminate, licenses, ngram_join, packing, quality, sharding, storage, toxicity

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def odd(spark):
    return spark.createDataFrame(ODD_DOCUMENTS, COLUMNS)


@pytest.mark.parametrize(("size", "percent", "bucket", "family"), [(3, 90, 4096, 1024), (5, 80, 4096, 1024), (2, 60, 8, 8)])
def test_join_finds_all_links(spark, monkeypatch, size, percent, bucket, family):
    monkeypatch.setattr(ngram_join, "BUCKET_BLOCK", bucket)
    monkeypatch.setattr(ngram_join, "FAMILY_BLOCK", family)
    rows = random_documents(150, seed=size)
    found = ngram_join.ngram_jaccard_join(spark.createDataFrame(rows, "doc_id long, text string"), size, percent)
    assert {tuple(r)[:4] for r in found.collect()} == similar_classes(rows, size, percent)


def test_join_of_odd_rows(spark, odd):
    found = ngram_join.ngram_jaccard_join(odd).select("doc_id", "n_shingles", "component_id", "n_links").collect()
    assert sorted(tuple(r) for r in found if r[0] is not None) == [(1, 0, 1, 0), (2, 0, 2, 0), (3, 0, 3, 0), (4, 1, 4, 1), (4, 1, 4, 1), (5, 1, 5, 0), (6, 1, 6, 0)]
    assert [tuple(r) for r in found if r[0] is None] == [(None, 4, None, 0)]
    assert ngram_join.ngram_jaccard_join(odd.limit(0)).count() == 0


def passages(rows, items, window):
    """Hit words and found items of each document, by looking at every place."""
    out = []
    for text in rows:
        words, hit, found = plain_words(text), set(), set()
        for item, passage in items:
            own = plain_words(passage)
            size = min(window, len(own))
            for k in range(len(own) - size + 1 if own else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == own[k : k + size]:
                        hit |= set(range(at, at + size))
                        found.add(str(item))
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("pass_bytes", [1 << 24, 300])
def test_benchmark_passages(spark, monkeypatch, pass_bytes):
    monkeypatch.setattr(decontaminate, "PASS_BYTES", pass_bytes)
    texts = [t for _, t in random_documents(60, seed=1, words=12)] + ["w1 W2, w3", "", None, "x" * 100_000]
    items = [(k, t) for k, t in random_documents(12, seed=2, words=12)] + [(50, "W2"), (51, "w3-w4"), (52, None), (53, ""), (50, "w5 w5")]
    docs = spark.createDataFrame([(k, t, "clash") for k, t in enumerate(texts)], "doc_id long, text string, N_HIT string")
    found = decontaminate.find_benchmark(docs, spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert [(r.n_words, r.n_hit, r.benchmark_items) for r in found.orderBy("doc_id").collect()] == passages(texts, items, 4)
    assert all(sum(s.last - s.first for s in r.benchmark_spans) == r.n_hit for r in found.collect())
    none = decontaminate.find_benchmark(docs, spark.createDataFrame([], "item_id long, text string"))
    assert none.agg(F.sum("n_hit")).first()[0] == 0


def test_license_notices(spark, odd):
    # Made-up texts around well-known notices, some of them misspelt.
    rows = {
        1: "x Released under the\nMIT License. mit license",
        2: "Permission is hereby granted, free of charge, to any persn obtaining a coppy of it",
        3: "All right reserved",
        4: "all rights were deserved, permits licensed",
        5: None,
    }
    found = licenses.find_licenses(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [[(p.label, p.word) for p in r.phrases] for r in found] == [[("mit", 4), ("mit", 6)], [], [], [], []]
    assert [[(n.label, n.first, n.last, n.edits) for n in r.notices] for r in found] == [[("mit-notice", 1, 6, 0)], [("mit-notice", 0, 13, 2)], [("all-rights-reserved", 0, 3, 1)], [], []]
    assert [r.license_score == 0 for r in found] == [False, False, False, True, True]
    assert licenses.find_licenses(odd).count() == len(ODD_DOCUMENTS)


def labelled(spark, n):
    """Made-up texts: toxic with a made-up insult and a group's name together, bad when full of symbols."""
    random = np.random.default_rng(4)
    docs, labels = [], []
    for k in range(n):
        insult, group, bad = (random.random(3) < (0.5, 0.5, 0.3)).tolist()
        words = [f"w{w}" for w in random.integers(0, 200, 30)] + ["blorkish"] * insult + ["zandians"] * group
        docs.append((k, " ".join(f"{w}$$$" if bad else w for w in random.permutation(words)), "en", f"s{k % 3}"))
        labels.append((k, int(not bad), int(insult and group)))
    return spark.createDataFrame(docs, COLUMNS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_toxicity_of_words_together(spark, odd):
    docs, labels = labelled(spark, 1500)
    model = toxicity.train(docs, labels, usable=F.col("doc_id") % 5 != 0)
    held = toxicity.score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0")
    assert held.where("(toxicity >= 0.5) = (toxic = 1)").count() >= 0.97 * held.count()
    scores = [r.toxicity for r in toxicity.score_toxicity(odd, model).collect()]
    assert len(scores) == len(ODD_DOCUMENTS) and all(0 <= s <= 1 for s in scores)
    untrained = toxicity.train(docs.limit(0), labels.limit(0))
    assert {r.toxicity for r in toxicity.score_toxicity(odd, untrained).collect()} == {0.5}


def test_quality_by_text_and_site(spark, odd):
    docs, labels = labelled(spark, 900)
    model = quality.train(docs, labels, usable=F.col("doc_id") % 5 != 0)
    judged = quality.judge_quality(docs, model, "source", "lang").join(labels.withColumnRenamed("quality", "good"), "doc_id").where("doc_id % 5 = 0")
    assert judged.where("(quality >= 0.5) = (good = 1)").count() >= 0.97 * judged.count()
    assert quality.judge_quality(odd, model, "source", "lang").where("quality BETWEEN 0 AND 1").count() == len(ODD_DOCUMENTS)
    assert quality.judge_quality(odd.limit(0), model, "source", "lang").count() == 0


def test_sites_lend_their_sections_evidence(spark):
    docs, labels = labelled(spark, 900)
    model = quality.train(docs, labels)
    texts = [r.text for r in docs.join(labels, "doc_id").where("quality = 1").limit(300).collect()]
    bad = [r.text for r in docs.join(labels, "doc_id").where("quality = 0").limit(200).collect()]
    rows = [(k, t, "en", "good site") for k, t in enumerate(texts)] + [(k, t, "en", "bad site") for k, t in enumerate(bad)] + [(900, texts[0], "fr", "good site"), (901, texts[0], "fr", "bad site")]
    judged = {r.doc_id: r for r in quality.judge_quality(spark.createDataFrame(rows, COLUMNS), model, "source", "lang").where("doc_id >= 900").collect()}
    assert judged[900].document_quality == judged[901].document_quality
    assert judged[900].quality > judged[901].quality


def test_sections_are_shrunk_towards_their_own_site(spark):
    docs, labels = labelled(spark, 900)
    model = quality.train(docs, labels)
    texts = {good: [r.text for r in docs.join(labels, "doc_id").where(f"quality = {good}").orderBy("doc_id").collect()] for good in (0, 1)}
    random = np.random.default_rng(8)

    def judged(chance):
        """Two sites with 10 sections of 20 documents each, of which a section has good ones by ``chance``."""
        rows = []
        for site in range(2):
            for section in range(10):
                good = (random.random(20) < chance(site, section)).astype(int)
                rows += [(len(rows) + k, texts[g][(len(rows) + k) % 200], f"part {section}", f"site {site}") for k, g in enumerate(good)]
        found = quality.judge_quality(spark.createDataFrame(rows, COLUMNS), model, "source", "lang").collect()
        return np.array([(r.site_quality, r.section_quality, r.source == "site 1") for r in found])

    alike = judged(lambda site, section: (0.2, 0.8)[site])
    assert alike[alike[:, 2] == 1, 0].min() > 0.6 and alike[alike[:, 2] == 0, 0].max() < 0.4
    assert np.abs(alike[:, 0] - alike[:, 1]).max() < 0.1
    differ = judged(lambda site, section: (0.1, 0.9)[section % 2])
    assert np.abs(differ[:, 0] - differ[:, 1]).mean() > 0.3


def test_shards_have_near_equal_sizes(spark, odd):
    random = np.random.default_rng(6)
    rows = [(k, f"copy{k % 7}" if k % 3 == 0 else f"own{k}", int(random.integers(1, 50)), f"s{k % 5}") for k in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, bytes long, source string")
    dimensions = {"bytes": F.col("bytes"), "source": sharding.leading_characters(F.col("source"))}
    placed = storage.numbered(sharding.kd_tree_shards(docs, dimensions, F.col("bytes"), shards=5), "slot", ["shard"], ["doc_id"], rows_per_block=100).toPandas()
    sizes = placed.groupby("shard")["bytes"].sum()
    assert len(placed) == 4000 and list(sizes.index) == list(range(5)) and sizes.max() < 1.02 * sizes.min()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in placed.groupby("shard").slot)
    assert placed.groupby("text").shard.nunique().max() == 1
    # A text with more copies than a shard holds is cut into as few parts as fit.
    hot = docs.withColumn("text", F.when(F.col("doc_id") % 2 == 0, "hot").otherwise(F.col("text")))
    placed = sharding.kd_tree_shards(hot, dimensions, F.col("bytes"), shards=5).toPandas()
    sizes, spread = placed.groupby("shard")["bytes"].sum(), placed.groupby("text").shard.nunique()
    assert sizes.max() < 1.1 * sizes.min() and spread.pop("hot") == 3 and spread.max() == 1
    assert sharding.kd_tree_shards(odd, {"n": F.length("text")}, F.lit(1), target_bytes=2).count() == len(ODD_DOCUMENTS)
    assert sharding.kd_tree_shards(odd.limit(0), {"n": F.length("text")}, F.lit(1), target_bytes=2).count() == 0


def test_packed_sequences_restore_the_documents(spark, odd):
    found = packing.pack_documents(odd, TOKENIZER, max_tokens=64, keep_ids=True).toPandas()
    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = sorted(tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for _, t, _, _ in ODD_DOCUMENTS)
    starts = found[found.start == 0]
    pieces = found.sort_values("piece")
    got = [np.concatenate(list(pieces[(pieces.doc_id == r.doc_id) & ((pieces.piece > 0) | (pieces.index == r.Index))].ids)).tolist() for r in starts[starts.doc_id.notna()].itertuples()]
    assert sorted(got + [list(starts[starts.doc_id.isna()].ids.iloc[0])]) == want
    for _, group in found.sort_values("offset").groupby("sequence_id"):
        assert group.length.sum() <= 64 and (group.offset == group.length.cumsum() - group.length).all()
    assert all(zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 for r in found.itertuples())
    assert packing.pack_documents(odd.limit(0), TOKENIZER).count() == 0


@pytest.mark.parametrize(("capacity", "lengths", "fewest"), [(10, [6, 6, 4, 4], 2), (10, [5, 5, 3, 3, 4], 2), (10, [4, 4, 4, 4, 3, 3, 2, 2, 2, 2], 3), (7, [], 0), (3, [3, 1], 2)])
def test_plans_are_optimal_on_small_cases(capacity, lengths, fewest):
    plan = packing.plan_sequences(packing.Counter(lengths), capacity)
    assert sum(times for _, times in plan) == fewest
    assert sorted(size for filling, times in plan for size in filling * times) == sorted(lengths)


def test_misspelt_notice_next_to_a_correct_one(spark):
    text = "Made up. All right reserved, all rights reserved. " + "word " * 50 + "Released under teh MIT license"
    [row] = licenses.find_licenses(spark.createDataFrame([(text,)], "text string")).collect()
    assert sorted((n.label, n.first, n.last, n.edits) for n in row.notices) == [("all-rights-reserved", 2, 5, 1), ("all-rights-reserved", 5, 8, 0), ("mit-notice", 58, 63, 2)]
    assert [(p.label, p.word) for p in row.phrases] == [("mit", 61)]
