"""Mix sources to target weights with capped water-filling, using only DataFrame operations.

A word budget is allocated to sources by weight. A source that would be repeated more than
``max_epochs`` times is capped and its excess redistributed, until none exceeds the cap. Each target
is then met with full epochs over the source's documents plus a seeded sample for the remainder.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    lit,
    md5,
    nanvl,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_mod,
    unhex,
    when,
    xxhash64,
)

from hazecast.llm.columns import (
    WORD_PATTERN,
    count_matches,
    unique_column_name,
    text_or_empty,
)
from hazecast.llm.joins import LookupTable
from hazecast.llm.numbering import add_row_numbers
from hazecast.session import materialize

# Aggregate each source into 2 ** 12 sampling hash ranges, so that no task sorts a whole source.
_RANGE_BITS = 12


def _source_key(source: Column) -> Column:
    """Return a compact, null-safe join key for the source."""
    return unhex(coalesce(md5(source.cast("string")), lit("")))


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float], source: str = "source"
) -> DataFrame:
    """Return ``source, weight``, assigning ``weights`` round-robin in code point order, nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    ranked, _ = add_row_numbers(sources, [asc_nulls_last("source")], "place")
    weight_idx = (col("place") % len(weights)).cast("int")
    return ranked.select(
        "source", lit([float(w) for w in weights])[weight_idx].alias("weight")
    )


def water_fill(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add each source's ``target``, given its ``source_size`` and a non-negative ``weight``.

    Each iteration caps the sources that are saturated at the current level and raises the level
    for the rest. It collects only three values to the driver, regardless of the number of sources.
    If the budget exceeds the capacity of the weighted sources, all of them end at their cap.
    """
    cap = col("source_size") * float(max_epochs)
    weight = col("weight")
    level, prev_num_capped = 0.0, None
    while True:
        is_capped = weight * level >= cap
        num_capped, allocated, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            return sources.withColumn("target", least(cap, weight * level))
        level = max(level, (budget - (allocated or 0)) / uncapped_weight)
        prev_num_capped = num_capped


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, ranges: DataFrame, targets: LookupTable
) -> LookupTable:
    """Return the highest sampling hash (``draw``) included in each source's final, partial epoch.

    Documents are selected in hash order while more than half of each fits the remaining budget.
    Only the hash range in which the budget runs out has to be sorted.
    """

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("size").over(Window.partitionBy("key").orderBy(order_col)) - col(
            "size"
        )

    remaining_words = try_mod("plan.target", "plan.source_size") - sum_preceding_words(
        "range"
    )
    planned = targets.attach(ranges, "key", "plan").withColumn("room", remaining_words)
    range_key = struct("key", "range")
    boundary_ranges = LookupTable(
        planned.filter("room > 0 AND room <= size"), range_key, "room"
    )
    boundary_docs = boundary_ranges.attach(doc_sizes, range_key, "room").filter(
        "room IS NOT NULL"
    )
    sizes_by_hash = boundary_docs.groupBy("key", "room", "draw").agg(
        F.sum("size").alias("size")
    )
    fits_budget = sum_preceding_words("draw") + col("size") / 2 < col("room")
    cutoff = coalesce(F.max(when(col("fits"), col("draw"))), F.min("draw") - 1)
    cutoffs = (
        sizes_by_hash.withColumn("fits", fits_budget)
        .groupBy("key")
        .agg(cutoff.alias("last"))
    )
    return LookupTable(cutoffs, "key", "last")


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Add ``size`` in words, the source's ``source_size`` and ``target``, and ``copies``.

    ``weights`` has ``source`` and ``weight``. Weights of duplicate sources are summed; a source that
    is missing, or whose weight is null, NaN or negative, gets no allocation. The budget is
    ``budget_share`` times the total word count. Documents get at most ``max_epochs`` copies and are
    never truncated, so a source misses its target by at most half a document. Sampling depends
    only on the ids and the seed.

    A null source is treated as its own source, and a null or empty text has size 0. Rows with a
    null id are sampled by their text. Rows that share an id all count towards the size and are
    sampled together as one document. An empty input returns an empty plan.
    """
    if max_epochs < 1 or max_epochs % 1 or budget_share < 0:
        raise ValueError(
            "max_epochs must be a positive whole number, budget_share at least 0."
        )
    key = _source_key(col(source))
    word_count = count_matches(text_or_empty(text), WORD_PATTERN)
    fallback_text = when(col(doc_id).isNull(), col(text))
    sampling_hash = shiftrightunsigned(xxhash64(lit(seed), doc_id, fallback_text), 1)
    doc_sizes = materialize(
        docs.select(key, sampling_hash, word_count).toDF("key", "draw", "size")
    )
    doc_sizes = doc_sizes.withColumn("range", shiftright("draw", 63 - _RANGE_BITS))
    ranges = materialize(
        doc_sizes.groupBy("key", "range").agg(F.sum("size").alias("size"))
    )

    weight = greatest(nanvl(col("weight").cast("double"), lit(0.0)), lit(0.0))
    source_weights = weights.select(_source_key(col("source")), lit(0), weight)
    sizes_and_weights = ranges.select("key", "size", lit(0.0).alias("weight")).union(
        source_weights
    )
    sums = (F.sum("size").alias("source_size"), F.sum("weight").alias("weight"))
    sources = materialize(sizes_and_weights.groupBy("key").agg(*sums))
    [total_words] = sources.agg(F.sum("source_size")).first()
    allocations = water_fill(sources, budget_share * (total_words or 0), max_epochs)
    targets = LookupTable(allocations, "key", struct("source_size", "target"))

    plan_col = unique_column_name(docs, "plan")
    cutoff_col = unique_column_name(docs, "last")
    joined = _compute_sampling_cutoffs(doc_sizes, ranges, targets).attach(
        targets.attach(docs, key, plan_col), key, cutoff_col
    )
    target = col(plan_col).target
    source_size = col(plan_col).source_size
    full_epochs = coalesce(floor(try_divide(target, source_size)), lit(0))
    copies = (
        full_epochs + when(sampling_hash <= col(cutoff_col), 1).otherwise(0)
    ).cast("int")
    output_cols = {
        "size": word_count,
        "source_size": source_size,
        "target": target,
        "copies": copies,
    }
    return joined.withColumns(output_cols).drop(plan_col, cutoff_col)


def mix_corpus(
    docs: DataFrame,
    weights: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    **options: float,
) -> DataFrame:
    """Return each row of ``docs``, unchanged, repeated as many times as ``plan_mix`` specifies."""
    packed = docs.select(doc_id, text, source, struct("*")).toDF(
        "doc_id", "text", "source", "row"
    )
    planned = plan_mix(packed, weights, **options)
    return planned.select("row", explode(array_repeat(lit(0), "copies"))).select(
        "row.*"
    )
