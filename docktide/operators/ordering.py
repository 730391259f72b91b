"""Order-dependent operations for skewed keys, so that no task has to sort all of a key's rows.

One network can hold a third of all snapshots, so a plain window over a key would bottleneck on a
single task. Rows are instead processed in blocks, such as days, and combined at block boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from docktide.functions.paths import stamp_day


def max_row_per_key(
    df: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the top row per key, sorting by the ``order`` columns descending with nulls last.

    Spark also applies the rank filter before the shuffle, so each input task emits one row per key.
    """
    window = Window.partitionBy(*key).orderBy(*map(F.desc, order))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def with_preceding_max(
    df: DataFrame,
    output_col: str,
    value_col: str,
    key: Sequence[str],
    order: Sequence[str],
    block: Column,
) -> DataFrame:
    """Add ``output_col``: the maximum ``value_col`` over the key's preceding rows, or null if none.

    ``block`` must be non-decreasing along ``order``, whose first column must not be null. If
    ``value_col`` is a struct that starts with the order columns, the maximum is the latest value.
    """

    def preceding_max(window: WindowSpec) -> Column:
        return F.max(value_col).over(window.rowsBetween(Window.unboundedPreceding, -1))

    with_block = df.withColumn("_block", block)
    block_max = with_block.groupBy(*key, "_block").agg(
        F.max(value_col).alias(value_col)
    )
    # Seed each block with a row holding the maximum of all earlier blocks. Its order columns are
    # null, so it sorts first.
    seed_rows = block_max.withColumn(
        value_col, preceding_max(Window.partitionBy(*key).orderBy("_block"))
    )
    return (
        with_block.unionByName(seed_rows, allowMissingColumns=True)
        .withColumn(
            output_col,
            preceding_max(Window.partitionBy(*key, "_block").orderBy(*order)),
        )
        .filter(F.col(order[0]).isNotNull())
        .drop("_block")
    )


def collapse_unchanged_periods(
    df: DataFrame, key: Sequence[str], value_col: str
) -> DataFrame:
    """Collapse each key's consecutive snapshots with the same ``value_col`` into one period.

    ``snapshot_id`` must be unique per key in ``df``. The result has the key, the value,
    ``first_snapshot_id``, ``last_snapshot_id`` and ``snapshot_count``.
    """
    snapshot_periods = df.select(
        *key,
        value_col,
        stamp_day("snapshot_id").alias("_day"),
        F.col("snapshot_id").alias("first_snapshot_id"),
        F.col("snapshot_id").alias("last_snapshot_id"),
        F.lit(1).alias("snapshot_count"),
    )
    daily_periods = _merge_adjacent_periods(
        snapshot_periods, [*key, "_day"], value_col, across_days=False
    )

    # Only a day's first and last periods can cross a day boundary. The rest stay grouped by day.
    day_window = Window.partitionBy(*key, "_day").orderBy("first_snapshot_id")
    is_inner = (
        F.lag("_day").over(day_window).isNotNull()
        & F.lead("_day").over(day_window).isNotNull()
    )
    flagged = daily_periods.withColumn("_inner_day", F.when(is_inner, F.col("_day")))
    merged = _merge_adjacent_periods(
        flagged, [*key, "_inner_day"], value_col, across_days=True
    )
    return merged.drop("_inner_day")


def _merge_adjacent_periods(
    periods: DataFrame, group_cols: Sequence[str], value_col: str, across_days: bool
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy("first_snapshot_id")
    is_continuation = F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    if across_days:
        is_continuation &= F.lag("_day").over(window) != F.col("_day")
    period_id = F.sum("_starts").over(window.rowsBetween(Window.unboundedPreceding, 0))
    return (
        periods.withColumn("_starts", F.when(is_continuation, 0).otherwise(1))
        .withColumn("_stretch", period_id)
        .groupBy(*group_cols, "_stretch")
        .agg(
            F.min(value_col).alias(value_col),
            F.min("first_snapshot_id").alias("first_snapshot_id"),
            F.max("last_snapshot_id").alias("last_snapshot_id"),
            F.sum("snapshot_count").alias("snapshot_count"),
        )
        .drop("_stretch")
    )
