"""Turn raw documents into packed training sequences.

``STAGES`` lists the steps in order.  Each takes the session, the documents
that the step before kept and the folder of the tables; each result is written
as Parquet and read again, so a step never repeats the work before it and a
lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm.benchmark_scan import drop_contaminated
from spark_demand.llm.binary_packing import pack_documents
from spark_demand.llm.compression_bands import keep_good
from spark_demand.llm.jaccard_groups import near_duplicate_groups
from spark_demand.llm.line_dedup import drop_common_lines
from spark_demand.workspace import run_folder


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are too short, repeat themselves or compress unlike prose."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share; ``n_chars``, where there is one, follows the text."""
    cleaned = drop_common_lines(docs).select(docs.columns)
    if "n_chars" not in docs.columns:
        return cleaned
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Rows that share an id are one document and stay or go together; rows
    without an id always stay.
    """
    groups = near_duplicate_groups(docs)
    copies = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold ten consecutive words, or all, of a test item."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of power-of-two lengths up to 4096, none across documents."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_duplicates),
    ("benchmark decontamination", benchmark_decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents and return the packed sequences."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        out = run_folder(spark, f"corpus/{name.replace(' ', '-')}")
        stage(spark, docs, folder).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
