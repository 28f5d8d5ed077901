"""Licence detection by hashing normalized text, using only DataFrame operations.

Copies of a licence differ in case, line wrapping, punctuation, the copyright line and a few
spellings. After normalization they are identical, so a join on the digest finds them, and text
with altered wording never matches the original licence.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    col,
    collect_set,
    concat,
    explode_outer,
    inline_outer,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from hazecast.llm.columns import bind_once, text_or_empty
from hazecast.llm.joins import LookupTable

# Spelling variants that are equivalent in a licence, mapped to their canonical form.
EQUIVALENT_SPELLINGS = {
    "&": "and",
    "acknowledgement": "acknowledgment",
    "authoris": "authoriz",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "https:": "http:",
    "judgement": "judgment",
    "licenc": "licens",
    "organis": "organiz",
    "programme": "program",
    "whilst": "while",
}

# Matches a copyright line and any "all rights reserved" line directly below it. Requiring a symbol,
# year or placeholder avoids matching a wrapped sentence that happens to start with "copyright".
_COPYRIGHT_LINE_PATTERN = (
    r"(?md)^[^\p{L}\p{N}\n(©]*+(?:copyright:? *+(?:\(c\)|[©\d<\[])|©|\(c\) *+\d{4}).*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved[^\p{L}\p{N}\n]*+$)?"
)


def normalize_lines(text: Column) -> Column:
    """Lower-case, strip copyright lines, normalize spelling and keep only alphanumerics and newlines."""
    text = regexp_replace(lower(text), _COPYRIGHT_LINE_PATTERN, "")
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        if " " not in variant:
            text = replace(text, lit(variant), lit(canonical))
    return regexp_replace(replace(text, lit(" "), lit("")), r"[^\p{L}\p{N}\n]+", "")


def digest(lines: Column) -> Column:
    """Return the SHA-256 of normalized lines, ignoring line wrapping."""
    text = replace(lines, lit("\n"), lit(""))
    for variant, canonical in EQUIVALENT_SPELLINGS.items():
        if " " in variant:
            text = replace(
                text, *(lit(s.replace(" ", "")) for s in (variant, canonical))
            )
    return sha2(text, 256)


def _compute_scoped_digests(lines: Column) -> Column:
    """Return digests of the full text and of each paragraph and line, tagged with their scope."""

    def hash_segments(scope: str, segments: Column) -> Column:
        return transform(
            segments,
            lambda segment: struct(
                lit(scope).alias("scope"), digest(segment).alias("digest")
            ),
        )

    return concat(
        hash_segments("text", array(lines)),
        hash_segments("paragraph", array_remove(split(lines, "\n\n+"), lines)),
        hash_segments("line", array_remove(split(lines, "\n"), "")),
    )


def scan_licenses(
    docs: DataFrame, catalog: DataFrame, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Return one row per document with the ``catalog`` licences that it matches or contains.

    ``catalog`` has ``license``, ``terms`` and ``text``, with any number of texts per licence. An
    optional ``digest`` column is used as a fallback where the text is missing.

    The result has ``doc_id``, the ``digest`` of the full normalized text, ``text_license`` if the
    full text matches a licence (the first by name if several match), and the sorted ``licenses``
    and ``terms`` that match the full text, a whole paragraph or a whole line.

    Null, empty and wordless texts match nothing. A null id is treated like any other id, and rows
    with the same id and normalized text are deduplicated. Other columns are ignored. Texts are
    never truncated or shuffled; only their digests are shuffled.
    """
    lines = normalize_lines(text_or_empty("text"))
    fallback_digest = lower("digest") if "digest" in catalog.columns else lit(None)
    catalog_digest = when(lines.rlike(r"[^\n]"), digest(lines)).otherwise(
        fallback_digest
    )
    valid_catalog = catalog.withColumn("digest", catalog_digest).dropna(
        subset=["license", "digest"]
    )
    entries = valid_catalog.groupBy("digest").agg(
        collect_set(struct("license", "terms")).alias("entries")
    )
    texts = docs.select(doc_id, text).toDF("doc_id", "text")
    hashed = texts.select(
        "doc_id",
        explode_outer(array(bind_once(lines, _compute_scoped_digests))).alias("units"),
    )
    with_doc_digest = hashed.select(
        "doc_id", col("units")[0].digest.alias("whole"), "units"
    )
    segments = with_doc_digest.select("doc_id", "whole", inline_outer("units"))
    matched = LookupTable(entries, "digest", "entries").attach(
        segments, "digest", "entries"
    )
    is_full_text = col("scope") == "text"
    return (
        matched.filter(is_full_text | col("entries").isNotNull())
        .select(
            "doc_id", col("whole").alias("digest"), "scope", inline_outer("entries")
        )
        .groupBy("doc_id", "digest")
        .agg(
            F.min(when(is_full_text, col("license"))).alias("text_license"),
            sort_array(collect_set("license")).alias("licenses"),
            sort_array(collect_set("terms")).alias("terms"),
        )
    )
