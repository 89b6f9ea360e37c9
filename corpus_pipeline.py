"""From raw documents to packed training sequences.

``run`` applies the ``STAGES`` one after another to the documents of a folder.  The result of each
stage is written to the shared folder and read back as the input of the next, so a lost executor costs
at most the work of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.llm.benchmark_filter import drop_contaminated
from parcelflow.llm.line_dedup import drop_repeated_lines
from parcelflow.llm.near_dedup import drop_near_duplicates
from parcelflow.llm.packing import pack_documents
from parcelflow.llm.quality_rules import drop_low_quality
from parcelflow.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects junk, as learnt from the folder's labels."""
    return drop_low_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves each longer line only in the first document that has it; n_chars follows the text."""
    cleaned = drop_repeated_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.coalesce(F.char_length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves the first document of each group of near copies."""
    return drop_near_duplicates(docs)


def remove_benchmark_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Rejects documents that contain passages of the folder's benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def fill_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenizes the documents and packs them into sequences of 4096 tokens."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", remove_repeated_lines),
    ("near dedup", keep_one_of_near_copies),
    ("benchmark decontamination", remove_benchmark_documents),
    ("packing", fill_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Packed sequences of the folder's documents: a row for each piece, with its token ids and place."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
