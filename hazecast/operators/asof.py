"""As-of (point-in-time) join: match each event to the version in effect at its timestamp."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from hazecast.operators.selection import union_by_name
from hazecast.operators.series import Series
from hazecast.session import materialize


def join_as_of(
    events_df: DataFrame,
    versions_df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Left-join each event to the latest version of its key at or before the event time.

    Versions are sorted by ``order_by``, whose first column is the valid-from timestamp;
    ``time_col`` holds the event time. Both tables are unioned into one timeline per key and the
    versions are forward-filled, which avoids generating non-matching event/version pairs.
    """
    valid_from_col, *tiebreakers = order_by
    version_cols = [name for name in versions_df.columns if name not in keys]
    version_timeline_df = versions_df.select(
        *keys,
        col(valid_from_col).alias("_moment"),
        lit(False).alias("_is_event"),
        struct(lit(0), *tiebreakers).alias("_tie"),
        struct(*version_cols).alias("_version"),
    )
    # The hash lets range partitioning split large groups of events with the same key and timestamp.
    event_timeline_df = events_df.withColumns(
        {
            "_moment": col(time_col),
            "_is_event": lit(True),
            "_event": xxhash64(*events_df.columns),
        }
    )
    timeline_df = materialize(union_by_name([event_timeline_df, version_timeline_df]))
    series = Series.of(timeline_df, keys, ["_moment", "_is_event", "_tie", "_event"])
    joined_df = series.fill(forward=["_version"]).rows.filter("_is_event")
    return joined_df.select(*events_df.columns, "_version.*")
