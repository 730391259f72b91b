"""Point-in-time URL filtering: each capture is checked against the rules in effect at fetch time.

A list entry has a ``pattern``, an ``action``, a ``category`` and an ``effective_at`` timestamp. A
pattern is a host, which also matches its subdomains, with an optional path, which also matches its
subpaths. The ``block`` and ``allow`` actions apply until the pattern's next entry, and ``remove``
only closes the previous interval.

Intervals are partitioned by rule and day to limit skew. This avoids sorting a frequently changing
pattern in a single task, and comparing each capture of a large host with all of its intervals.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docktide.session import checkpoint

# In ascending precedence, to break ties between entries with the same pattern and timestamp.
ACTIONS = ["remove", "allow", "block"]
VERDICT_COLUMNS = ["blocked", "rule", "category", "valid_from", "valid_to"]

_URL_PATTERN = r"^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:\s]*)[^/?#]*([^?#\s]*)"
_MICROS_PER_DAY = 86_400_000_000


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Build validity intervals per ``rule`` (normalised pattern), with ``action`` and ``category``.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for an open interval. Entries
    without a host, a timestamp or a known action are dropped, and the rest are deduplicated.
    """
    labels, segments = _split_url(F.col("pattern"))
    precedence = F.array_position(F.lit(ACTIONS), F.col("action"))
    changes = (
        entries.filter(
            (F.size(labels) > 0) & (precedence > 0) & F.isnotnull("effective_at")
        )
        .groupBy(
            _format_rule(labels, segments).alias("rule"),
            F.col("effective_at").alias("valid_from"),
        )
        .agg(F.max(F.struct(precedence, "action", "category")).alias("entry"))
        .select("rule", "entry.action", "entry.category", "valid_from")
        .withColumn("day", _day(F.col("valid_from")))
    )
    next_day_start = F.lead("first").over(Window.partitionBy("rule").orderBy("day"))
    days = _first_change_per_day(changes).select(
        "rule", "day", next_day_start.alias("next_day")
    )
    next_in_day = F.lead("valid_from").over(
        Window.partitionBy("rule", "day").orderBy("valid_from")
    )
    return (
        changes.join(days, ["rule", "day"])
        .withColumn("valid_to", F.coalesce(next_in_day, "next_day"))
        .filter("action != 'remove'")
        .select("rule", "action", "category", "valid_from", "valid_to")
    )


def evaluate_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Evaluate each capture (``url``, ``fetched_at``) against the entries in effect at fetch time.

    The rule with the longest host takes precedence, then the one with the longest path. All rows
    and columns are preserved, and ``VERDICT_COLUMNS`` are added or replaced. A capture with no
    matching rule, host or timestamp is not blocked and has nulls in the other verdict columns.
    Matching ignores the scheme, user, port, query, fragment and the case of the host.
    """
    intervals = checkpoint(
        validity_intervals(entries).withColumn("day", _day(F.col("valid_from")))
    )
    day_index = checkpoint(
        _first_change_per_day(intervals)
        .groupBy("rule")
        .agg(F.collect_list("first").alias("firsts"))
    )
    max_depths = intervals.agg(
        *(F.max(F.size(part)) for part in _split_url(F.col("rule")))
    ).first()
    fetched_at = F.col("fetched_at")
    latest_day = _day(F.array_max(F.filter("firsts", lambda ts: ts <= fetched_at)))
    verdict = F.struct(
        (F.col("action") == "block").alias("blocked"), *VERDICT_COLUMNS[1:]
    )
    verdicts = checkpoint(
        _generate_candidate_rules(
            captures.select("url", "fetched_at").dropna().distinct(), *max_depths
        )
        .join(day_index, "rule")
        .withColumn("day", latest_day)
        .join(intervals, ["rule", "day"])
        .filter(
            "valid_from <= fetched_at AND (valid_to IS NULL OR fetched_at < valid_to)"
        )
        .groupBy("url", "fetched_at")
        .agg(
            F.max_by(verdict, F.struct("label_count", "segment_count")).alias("verdict")
        )
    )
    packed = captures.select("url", "fetched_at", F.struct("*").alias("row"))
    passthrough_columns = [
        name for name in captures.columns if name.lower() not in VERDICT_COLUMNS
    ]
    return packed.join(verdicts, ["url", "fetched_at"], "left").select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        F.coalesce("verdict.blocked", F.lit(False)).alias("blocked"),
        *(f"verdict.{name}" for name in VERDICT_COLUMNS[1:]),
    )


def _generate_candidate_rules(
    captures: DataFrame, max_labels: int | None, max_segments: int | None
) -> DataFrame:
    """Explode each ``url`` into the rules that could match it, up to the max host and path depth."""
    labels, segments = _split_url(F.col("url"))
    label_counts = F.sequence(
        F.lit(1), F.least(F.size("labels"), F.lit(max_labels or 1))
    )
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size("segments"), F.lit(max_segments or 0))
    )
    host = F.slice("labels", -F.col("label_count"), "label_count")
    return (
        captures.withColumns({"labels": labels, "segments": segments})
        .filter(F.size("labels") > 0)
        .withColumn("label_count", F.explode(label_counts))
        .withColumn("segment_count", F.explode(segment_counts))
        .withColumn("rule", _format_rule(host, F.slice("segments", 1, "segment_count")))
    )


def _first_change_per_day(changes: DataFrame) -> DataFrame:
    return changes.groupBy("rule", "day").agg(F.min("valid_from").alias("first"))


def _split_url(url: Column) -> tuple[Column, Column]:
    """Split a URL into host labels and path segments."""
    host, path = (F.regexp_extract(url, _URL_PATTERN, group) for group in (1, 2))
    return F.array_remove(F.split(F.lower(host), r"\."), ""), F.array_remove(
        F.split(path, "/"), ""
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _day(timestamp: Column) -> Column:
    return F.floor(F.unix_micros(timestamp) / _MICROS_PER_DAY)
