"""Queries that run each corpus operator on a full table, as functions of ``(spark, data_dir)``.

``data_dir`` contains ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``labels.parquet``
(doc_id, toxic) and ``embeddings.parquet`` (vec_id, embedding). Large outputs, such as token ids and
cleaned texts, are reported as digests.
"""

import hashlib
from collections.abc import Buffer, Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
)

from hazecast.llm import bpe, licenses, mixing, neighbours, passages, quality, sharding
from hazecast.llm.license_texts import build_default_catalog
from hazecast.llm.near_duplicates import NearDuplicateDetector
from hazecast.llm.toxicity import ToxicityModel
from hazecast.llm.vocabulary import Vocabulary
from hazecast.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
SHARDS = 24


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the 20% ``held_out`` labels."""
    docs = read_documents(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    train_labels_df = spark.read.parquet(table_path(data_dir, "labels")).filter(
        ~is_held_out
    )
    scored_df = ToxicityModel.fit(docs, train_labels_df).transform(docs)
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded bytes."""

    @arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def compute_digests(round_trips: pa.Array) -> pa.Array:
        token_ids, decoded = round_trips.flatten()
        columns = {
            "n_tokens": token_ids.value_lengths().cast(pa.int64()),
            "ids_sha256": _sha256(
                ids.values.to_numpy().astype("<u4") for ids in token_ids
            ),
            "decoded_sha256": _sha256(content.as_py() for content in decoded),
        }
        return pa.record_batch(columns).to_struct_array()

    report = compute_digests(bpe.encode_and_decode(spark, Vocabulary.load())).alias(
        "report"
    )
    return (
        read_documents(spark, data_dir)
        .select("doc_id", report)
        .select("doc_id", "report.*")
    )


def _sha256(contents: Iterable[Buffer]) -> pa.Array:
    return pa.array(
        [hashlib.sha256(content).hexdigest() for content in contents], pa.string()
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    docs = read_documents(spark, data_dir)
    plan_df = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manifest of 24 shuffled shards: each document's position, stored size and checksum."""
    content = coalesce("text", lit("")).cast("binary")
    records_df = read_documents(spark, data_dir).select(
        "doc_id",
        (length(content).cast("long") + 8).alias("size"),
        crc32(content).alias("text_crc32"),
    )
    return sharding.assign_shards(records_df, SHARDS).select(
        *records_df.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )


def quality_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, its failed rules, and whether the current policy keeps it."""
    return quality.apply_policy(
        quality.build_quality_ledger(read_documents(spark, data_dir))
    ).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        quality.BASE_POLICY.rejects(col("failed_rules")).alias("base_failed"),
        "kept",
        "failed_rules",
        "policy_version",
        "n_lines",
        "n_capitals",
        "n_non_letters",
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licenses that each document matches or contains."""
    return licenses.scan_licenses(
        read_documents(spark, data_dir), build_default_catalog(spark)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, identified by its minimum id."""
    return (
        NearDuplicateDetector()
        .classify(read_documents(spark, data_dir))
        .select("doc_id", "class_id")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte passages seen in earlier documents; return removal counts and a digest of the rest."""
    return passages.remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return neighbours.find_nearest_neighbours(
        vectors.filter("vec_id % 20 = 0"), vectors, k=20
    )
