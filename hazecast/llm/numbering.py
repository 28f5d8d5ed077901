"""Global row numbering without a single-partition sort."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
)

from hazecast.llm.columns import unique_column_name
from hazecast.session import materialize, create_small_df

# monotonically_increasing_id stores the row offset in these low bits and the partition id above.
_ROW_OFFSET_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with zero-based row numbers by ``order_by`` in ``output_col``, and its row count.

    Range partitions are numbered in parallel and materialized to shared storage, so the numbers
    are stable after executor loss. Only one count per partition is collected and broadcast. Tied
    rows are numbered in nondeterministic order and may span several partitions.
    """
    source_col, id_col, partition_col, offset_col = (
        unique_column_name(df, s) for s in ("origin", "place", "part", "first")
    )
    sorted_df = materialize(
        df.withColumn(source_col, spark_partition_id())
        .repartitionByRange(*order_by, source_col)
        .sortWithinPartitions(*order_by)
        .withColumn(id_col, monotonically_increasing_id())
        .drop(source_col)
    ).withColumn(partition_col, shiftright(id_col, _ROW_OFFSET_BITS))
    counts = dict(sorted(sorted_df.groupBy(partition_col).count().collect()))
    offsets = zip(counts, accumulate(counts.values(), initial=0))
    offsets_df = create_small_df(
        df.sparkSession, offsets, f"{partition_col} long, {offset_col} long"
    )
    row_number = col(offset_col) + col(id_col) % (1 << _ROW_OFFSET_BITS)
    numbered_df = sorted_df.join(broadcast(offsets_df), partition_col).withColumn(
        output_col, row_number
    )
    return numbered_df.drop(id_col, partition_col, offset_col), sum(counts.values())
