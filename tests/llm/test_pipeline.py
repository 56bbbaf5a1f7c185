"""The stages of the document pipeline on small tables."""

from corpus_rows import COLUMNS, ODD_DOCUMENTS
from pyspark.sql import functions as F

import corpus_pipeline


def write(spark, folder, docs, labels, items):
    for name, rows, columns in (("documents", docs, COLUMNS), ("labels", labels, "doc_id long, quality int, toxic int"), ("benchmark", items, "item_id long, text string")):
        spark.createDataFrame(rows, columns).write.parquet(f"{folder}/{name}.parquet")


def test_stages_keep_columns_and_take_odd_rows(spark, tmp_path):
    good = [(k, f"plain words of document number {k} go on and on for a while here", "en", "a") for k in range(10, 40)]
    near = [(50, " ".join(f"v{k}" for k in range(100)), "en", "a"), (51, " ".join(f"v{k}" for k in range(99)), "en", "a")]
    passage = " ".join(f"b{k}" for k in range(20))
    write(spark, str(tmp_path), [*ODD_DOCUMENTS, *good, *near, (60, passage, "en", "b")], [(k, 1, 0) for k in range(10, 40)], [(1, passage)])
    own = {"quality": "q", "toxicity": "t", "text_hash": "h", "n_words": "n"}
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").withColumns({name: F.lit(value) for name, value in own.items()})
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        assert {tuple(r) for r in out.select(*own).collect()} == {tuple(own.values())}
        kept[name] = {r.doc_id for r in out.collect()}
        assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0
    assert {*range(10, 40), 50, 51, 60} <= kept["quality"]
    everyone = {r.doc_id for r in docs.collect()}
    assert everyone - kept["near duplicates"] == {51}
    assert everyone - kept["benchmark decontamination"] == {60}
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert set(range(10, 40)) | {50} <= {r.doc_id for r in packed.collect()}
