"""Corpus preprocessing pipeline: filter, deduplicate, redact, mix and tokenize documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. Its
result is written to shared storage as Parquet and read back, so no stage is recomputed.

Every stage processes texts without truncation, passes extra columns through and returns an empty
DataFrame for empty input. Duplicate rows and null ids get no special handling unless noted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, size

from hazecast.llm import bpe, mixing, quality, secrets
from hazecast.llm.columns import with_struct_fields
from hazecast.llm.near_duplicates import NearDuplicateDetector
from hazecast.llm.queries import SOURCE_WEIGHTS, read_documents
from hazecast.llm.vocabulary import Vocabulary
from hazecast.session import make_scratch_path


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the prose quality policy, including null and empty texts."""
    return quality.filter_by_policy(docs, quality.PROSE_POLICY)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts form one cluster. Duplicate rows are kept once, but rows with a null id
    are always kept.
    """
    return NearDuplicateDetector().deduplicate(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` for modified texts.

    No rows are dropped, and null texts stay null.
    """
    scanner = secrets.Scanner(Vocabulary.load())
    return secrets.redact_secrets(docs, scanner, length="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents to cyclic source weights of 5, 2 and 1, capped at three epochs.

    Upsampled documents keep their id. A null source is treated as its own source.
    """
    return mixing.mix_corpus(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with ``token_ids`` and flag whether the round trip is lossless.

    Null and empty texts produce no tokens.
    """
    decoded_df = with_struct_fields(
        docs, bpe.encode_and_decode(spark, Vocabulary.load())
    )
    original = coalesce("text", lit("")).cast("binary")
    stats = {
        "n_tokens": size("token_ids").cast("long"),
        "lossless": col("decoded") == original,
    }
    return decoded_df.withColumns(stats).drop("text", "decoded")


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_duplicates", drop_near_duplicates),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``. An empty table gives an empty result."""
    docs = read_documents(spark, sf_dir)
    scratch_dir = make_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
