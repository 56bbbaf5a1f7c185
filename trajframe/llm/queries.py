"""The corpus operators applied to the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trajframe.llm import decontaminate, extract, licenses, neighbours, ngram_join, packing, quality, sharding, storage, toxicity, warc
from trajframe.sources.tables import read_table


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components of documents whose three-word shingles are alike by 0.9 or more."""
    return ngram_join.ngram_jaccard_join(read_table(spark, base_dir, "documents"), size=3, percent=90)


def benchmark_contamination(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of each document is inside a benchmark passage; from a twentieth on it is contaminated."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark(docs, read_table(spark, base_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("benchmark_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("benchmark_items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels; the rest is for measuring it."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    fifth = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = toxicity.train(docs, read_table(spark, base_dir, "labels"), usable=fifth != 0)
    scored = toxicity.score_toxicity(docs, model, score_column="score")
    return scored.select("doc_id", (fifth == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """License phrases and notices of every document, with their places and labels."""
    found = licenses.find_licenses(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    base = F.array_distinct("phrases.label")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"),
        F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(base), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, "notices.label")), ",").alias("labels"),
        F.col("license_score").alias("score"),
        "notices",
    )


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest other vectors of every twentieth vector."""
    return neighbours.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def site_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, from its text and from its source and the source's language section."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "lang", "text")
    model = quality.train(docs, read_table(spark, base_dir, "labels"))
    judged = quality.judge_quality(docs, model, site_column="source", section_column="lang")
    return judged.drop("text").withColumn("keep", F.col("quality") >= 0.5)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents in 16 shards of near equal size, cut along length, source and language."""
    docs = read_table(spark, base_dir, "documents")
    text = F.encode("text", "UTF-8")
    rows = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.coalesce(F.crc32(text), F.lit(0)).cast("long").alias("text_crc32"),
        F.sha2(text, 256).alias("copy_of"),
        "source",
        "lang",
    )
    dimensions = {"length": F.log("size"), "source": sharding.leading_characters(F.col("source")), "language": sharding.leading_characters(F.col("lang"))}
    placed = sharding.kd_tree_shards(rows, dimensions, F.col("size"), shards=16, group_column="copy_of")
    numbered = storage.numbered(placed, "slot", ["shard"], ["doc_id", "text_crc32"])
    return numbered.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as pieces of training sequences of at most 2048 tokens."""
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(read_table(spark, base_dir, "documents"), tokenizer_file, max_tokens=2048)


def article_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = extract.extract_main_text(read_table(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write every web page to an archive, look all of them up in its index, and read them back."""
    pages = read_table(spark, base_dir, "pages")
    records = warc.read_records(warc.find_records(warc.write_archive(pages), pages))
    return records.select(F.col("page").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
