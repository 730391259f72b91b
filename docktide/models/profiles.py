"""Expected values per station and *slot*: a local hour of day, on weekdays or at weekends.

A sparse slot is shrunk towards the mean of the same hour over all days, which is in turn shrunk
towards the station's overall mean. Profiles store sums and counts rather than means, so that
training rows can use leave-one-out means and avoid target leakage.

No rows are dropped. To keep a feed error from dominating a mean, values are clipped to the
station's ``ceiling``: twice its 98th-percentile bike count, plus one.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.functions import clock
from docktide.functions.clock import HOURS_PER_DAY
from docktide.operators.hourly_values import STATION_ORDER
from docktide.sources.schemas import STATION_KEY

NUM_SLOTS = 2 * HOURS_PER_DAY

# Weights of the prior means, as pseudo-counts.
STATION_WEIGHT = 0.3
HOUR_WEIGHT = 1.0

# Above 23/24, so that a daily one-hour peak is not treated as an outlier.
CEILING_QUANTILE = 0.98


def hour_to_slot(hour: Column | str) -> Column:
    is_weekend = clock.is_weekend_in(hour, clock.LOCAL_ZONE).cast("int")
    return clock.hour_in(hour, clock.LOCAL_ZONE) + is_weekend * HOURS_PER_DAY


def fit_profiles(series: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute each station's ``ceiling`` and totals of ``measures``, overall and by ``slot``."""
    station_window = Window.partitionBy(STATION_ORDER)
    is_inlier = (
        F.percent_rank().over(station_window.orderBy("bikes", "hour_match"))
        <= CEILING_QUANTILE
    )
    with_ceiling = series.withColumn(
        "ordinary", F.when(is_inlier, F.col("bikes"))
    ).withColumn("ceiling", 2.0 * F.max("ordinary").over(station_window) + 1)
    sums = {
        f"{name}_sum": F.expr(f"sum({_clip_to_ceiling(name)})") for name in measures
    }
    totals = sums | {f"{name}_count": F.count(name) for name in measures}
    per_slot = with_ceiling.groupBy(*STATION_KEY, "ceiling", "slot").agg(
        F.struct(*(total.alias(name) for name, total in totals.items())).alias("totals")
    )
    return per_slot.groupBy(STATION_KEY).agg(
        F.max("ceiling").alias("ceiling"),
        F.expr("map_from_entries(collect_list((slot, totals))) AS slots"),
        F.struct(*(F.sum(f"totals.{name}").alias(name) for name in totals)).alias(
            "of_station"
        ),
    )


def with_expected_values(
    df: DataFrame, measures: Sequence[str], leave_own_out: bool = False
) -> DataFrame:
    """Add ``usual_<measure>`` to rows that have a ``slot`` and are joined to their profile.

    The values are null for a station without a profile.
    """
    totals = {
        "of_slot": F.expr("slots[slot]"),
        "of_other_days": F.expr(f"slots[(slot + {HOURS_PER_DAY}) % {NUM_SLOTS}]"),
    }
    expected = {
        f"usual_{name}": _smoothed_mean(name, leave_own_out) for name in measures
    }
    return df.withColumns(totals).withColumns(expected).drop(*totals)


def _clip_to_ceiling(measure: str) -> str:
    return f"(sign({measure}) * least(abs(double({measure})), ceiling))"


def _smoothed_mean(measure: str, leave_own_out: bool) -> Column:
    excluded_value = _clip_to_ceiling(measure) if leave_own_out else "double(NULL)"

    def build_total_sql(statistic: str, excluded: str, levels: Sequence[str]) -> str:
        sum_sql = " + ".join(
            f"coalesce({level}.{measure}_{statistic}, 0)" for level in levels
        )
        return f"({sum_sql} - {excluded})"

    def build_mean_sql(levels: Sequence[str], prior: str, weight: float) -> str:
        total = build_total_sql("sum", f"coalesce({excluded_value}, 0)", levels)
        count = build_total_sql("count", f"int({excluded_value} IS NOT NULL)", levels)
        return f"try_divide({total} + {weight}D * {prior}, {count} + {weight}D)"

    station_mean = build_mean_sql(["of_station"], "0", 0)
    hour_mean = build_mean_sql(
        ["of_slot", "of_other_days"], station_mean, STATION_WEIGHT
    )
    return F.expr(build_mean_sql(["of_slot"], hour_mean, HOUR_WEIGHT))
