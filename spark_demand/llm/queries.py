"""Each corpus operator applied to its whole table.

Every function takes the session and the folder that holds the tables as
``<name>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spark_demand.llm import (
    benchmark_scan,
    best_fit_packing,
    binary_packing,
    compression_bands,
    filter_audit,
    jaccard_groups,
    license_index,
    line_dedup,
    link_trust,
    phrase_mining,
    segment_language,
    shard_table,
    wavelet_shards,
)
from spark_demand.workspace import run_folder


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def wavelet_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as wavelet-matrix token shards and read every document back."""
    shards = wavelet_shards.write_shards(
        table(spark, folder, "documents"), run_folder(spark, "token-shards")
    )
    return wavelet_shards.document_checksums(shards)


def pack_by_powers_of_two(spark: SparkSession, folder: str) -> DataFrame:
    """Cut all documents into power-of-two sequences of at most 4096 tokens, each with its checksum."""
    pieces = binary_packing.pack_documents(table(spark, folder, "documents"))
    return packed_digest(pieces)


def packed_digest(pieces: DataFrame) -> DataFrame:
    """Packed pieces with the CRC-32 of their ids in place of the ids; each starts its sequence."""
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        F.lit(0).cast("long").alias("offset"),
        "bucket",
    )


#: Shards of the placement query.
PLACEMENT_SHARDS = [f"shard-{k:04d}" for k in range(1024)]

#: Address rules, each for a host with its subdomains and the start of a path.
URL_RULES = [
    link_trust.UrlRule("org", "/", "allow"),
    link_trust.UrlRule("example.org", "/es/", "block"),
    link_trust.UrlRule("example.org", "/en/1", "block"),
    link_trust.UrlRule("com", "/fr/", "allow"),
    link_trust.UrlRule("com", "/de/", "block"),
]


def place_on_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, text included, with its slot and shard from a permutation-filled lookup table."""
    return shard_table.place(table(spark, folder, "documents"), PLACEMENT_SHARDS)


def drop_shared_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Line counts and the checksum of what each document keeps after common lines are dropped."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return line_dedup.drop_common_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def judge_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page: by the longest fitting rule, else by what links say of its host."""
    return link_trust.judge_pages(table(spark, folder, "pages"), URL_RULES)


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices in every document, with the places of the base phrases."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = docs.select("doc_id", license_index.find_licenses(docs).alias("found"))
    return found.select(
        "doc_id",
        *(f"found.{c}" for c in ("n_words", "n_base", "first_word", "last_word")),
        *(F.array_join(f"found.{c}", ",").alias(c) for c in ("base_labels", "labels")),
        "found.score",
    )


def judge_by_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Text measures, compression ratios and the verdict for every document."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judged = docs.select("doc_id", compression_bands.measures(F.col("text")).alias("m")).select("doc_id", "m.*")
    # The measures of compression stand last.
    return judged.select(*(c for c in judged.columns if c not in ("ratio", "bad_chunks")), "ratio", "bad_chunks")


def find_benchmark_text(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document lie in benchmark windows, and in how many items' windows."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = benchmark_scan.scan(docs, table(spark, folder, "benchmark")).drop("text")
    n_hit = F.size("found.hits").cast("long")
    return found.select(
        "doc_id",
        "found.n_words",
        n_hit.alias("n_hit"),
        F.size("found.items").cast("long").alias("n_items"),
        benchmark_scan.item_list_sha256(F.col("found.items")).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
    )


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that never sees a fifth of the documents."""
    docs = table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = segment_language.fit(docs.filter(~held_out))
    guessed = docs.select("doc_id", held_out.alias("held_out"), model.predict(F.col("text")).alias("guess"))
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles overlap by at least 85 per cent."""
    return jaccard_groups.near_duplicate_groups(table(spark, folder, "documents"), words=4, percent=85)


def mine_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of each language."""
    return phrase_mining.collocations(table(spark, folder, "documents"))


def audit_filters(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, at each step of each of their 120 orders."""
    return filter_audit.audit_filters(table(spark, folder, "documents"), table(spark, folder, "labels"))


def pack_by_best_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in sequences of 2048 tokens, with the checksum of each piece."""
    pieces = best_fit_packing.pack_documents(table(spark, folder, "documents"))
    return pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset"
    )
