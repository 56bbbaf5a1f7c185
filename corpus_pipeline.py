"""From raw documents to packed training sequences.

Low-quality documents go first, then toxic ones; of near duplicates one stays;
documents that benchmark passages take up to a twentieth or more go; the rest is
tokenized and packed.  Every stage works on all that the stage before it kept.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.llm import decontaminate, ngram_join, packing, quality, toxicity
from trajframe.llm.storage import discard, staged
from trajframe.sources.tables import read_table


def renamed_apart(docs: DataFrame, stage: Callable[[DataFrame], DataFrame], *added: str) -> DataFrame:
    """The columns of ``docs`` after a stage that adds columns, of which some may have the same names."""
    held = {c: f"held {k}" for k, c in enumerate(docs.columns) if c.lower() in added}
    return stage(docs.withColumnsRenamed(held)).select(*[F.col(f"`{held.get(c, c)}`").alias(c) for c in docs.columns])


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably good, by their text and their source."""
    model = quality.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))

    def judge(docs: DataFrame) -> DataFrame:
        return quality.judge_quality(docs, model, site_column="source", section_column="lang").where("quality >= 0.5")

    return renamed_apart(docs, judge, "document_quality", "site_quality", "section_quality", "quality")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are probably not toxic."""
    model = toxicity.train(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return renamed_apart(docs, lambda docs: toxicity.score_toxicity(docs, model).where("toxicity < 0.5"), "toxicity")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the least id of each group whose five-word shingles are alike by 0.8 or more."""
    classes = ngram_join.ngram_jaccard_join(docs, size=5, percent=80)
    firsts = classes.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("kept_id"), F.col("text_hash").alias("kept_text")).distinct()

    def keep(docs: DataFrame) -> DataFrame:
        hashed = docs.withColumn("own_text", F.xxhash64("text"))
        kept = hashed.join(firsts, F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("own_text") == F.col("kept_text")), "left_semi")
        return kept.dropDuplicates(["doc_id", "own_text"])

    return renamed_apart(docs, keep, "kept_id", "kept_text", "own_text")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of whose words less than a twentieth are inside benchmark passages."""
    benchmark = read_table(spark, sf_dir, "benchmark")

    def search(docs: DataFrame) -> DataFrame:
        return decontaminate.find_benchmark(docs, benchmark).where("n_hit = 0 OR 20 * n_hit < n_words")

    return renamed_apart(docs, search, "n_words", "n_hit", "benchmark_spans", "benchmark_items")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents and their places in sequences of at most 2048 tokens."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), max_tokens=2048)


STAGES = [
    ("quality", keep_good),
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is stored before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        former, docs = docs, staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        discard(former)
    return docs
