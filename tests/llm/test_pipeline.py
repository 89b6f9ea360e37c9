"""The corpus pipeline: every stage works on what the one before it kept."""

import corpus_pipeline
from parcelflow.workspace import materialize


def test_stages(spark, tables):
    docs = source = spark.read.parquet(f"{tables}/documents.parquet")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables))
        assert docs.schema == source.schema
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] == sizes[2] > sizes[3] > sizes[4] > 0
    packed = corpus_pipeline.run(spark, tables)
    assert packed.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0
