"""Detect benchmark items in documents, even with changed numbers, names or units. No Python UDFs.

Items and documents are normalised to *templates*: lowercase tokens in which each number, name and
unit is replaced by a typed placeholder, or *slot*. Sliding windows over the templates are joined on
their hash. Document windows that match the same item at the same offset form an *alignment*, which
counts only if its slots are consistent: a value that recurs in the item must be replaced by the
same value throughout.
"""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.llm.identity import DOCUMENT_KEY, document_key, anti_join_keys
from docktide.llm.intermediates import compact_partitions
from docktide.session import checkpoint

NAME, NUMBER, UNIT = SLOTS = "<name>", "<number>", "<unit>"

# Words treated as units when they follow a number, with an optional plural "s".
UNITS = """
    % percent mm cm m km inch inches foot feet ft yard mile meter metre centimeter centimetre
    kilometer kilometre mph kph mg g kg gram kilogram ton tonne lb pound oz ounce ml l liter litre
    gallon cup ms sec second min minute h hr hour day week month year cent dollar euro yen degree
    watt volt kb mb gb
""".split()

# Words that are capitalised only because they start a sentence, so are not treated as names.
SENTENCE_STARTERS = """
    After All An And As At Before But Calculate Each Every Find For From Given He Her His How If In
    It Of On One She So Suppose That The Their Then There These They This To We What When Where
    Which While Who Why With You
""".split()

_CAPITALISED_PATTERN = rf"(?=\p{{Lu}}\p{{Ll}})(?!(?:{'|'.join(SENTENCE_STARTERS)})(?!\p{{L}}))[\p{{L}}\p{{M}}]++"
# The first alternative is only a fast path for the most common case of the third.
_TOKEN_PATTERN = "|".join(
    [
        r"[a-z]++[\p{L}\p{M}]*+",
        rf"{_CAPITALISED_PATTERN}(?: {_CAPITALISED_PATTERN}){{0,2}}",
        r"[\p{L}\p{M}]++",
        r"\p{N}++(?:[.,]\p{N}++){0,6}",
        r"[\p{Sc}%+=×÷^]",
    ]
)

# Windows with fewer non-slot tokens, such as table rows, are too generic and must match literally.
_MIN_FIXED_WORDS = 3
_MIN_ITEM_TOKENS = 4


def find_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    token_threshold: int = 25,
    max_broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Return a row for each document and ``benchmark`` item (``item_id``, ``text``) it contains.

    A document contains an item if matching windows cover at least ``min_coverage`` of the item's
    tokens, or at least ``token_threshold`` tokens. Returns ``doc_id``, ``item_id``,
    ``matched_tokens``, ``coverage`` and ``changed_slots``, the number of replaced values (0 for a
    literal copy).

    Punctuation and whitespace are ignored, and all-lowercase or all-uppercase copies also match.
    Items shorter than the window must match in full, and items under four tokens are skipped. Null
    and empty texts never match, null IDs are reported as null, and duplicate rows count once.
    """
    leaks = _match_benchmark_items(
        documents,
        benchmark,
        window,
        min_coverage,
        token_threshold,
        max_broadcast_windows,
    )
    return leaks.drop(*DOCUMENT_KEY)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 8,
    min_coverage: float = 0.5,
    token_threshold: int = 25,
    max_broadcast_windows: int = 2_000_000,
) -> DataFrame:
    """Drop the ``documents`` flagged by ``find_leaks``, preserving all columns."""
    leaks = _match_benchmark_items(
        documents,
        benchmark,
        window,
        min_coverage,
        token_threshold,
        max_broadcast_windows,
    )
    return anti_join_keys(
        documents, checkpoint(compact_partitions(leaks.select(DOCUMENT_KEY)))
    )


def tokens_of(text: Column) -> Column:
    """Tokenise text into words, names, numbers, and currency and arithmetic symbols.

    A name is a sequence of up to three capitalised words.
    """
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(_TOKEN_PATTERN), 0)


def to_template(tokens: Column) -> Column:
    """Lowercase the tokens and replace each name, number and unit with a placeholder."""
    line = F.concat(F.lit("\t"), F.concat_ws("\t", tokens))
    line = F.lower(
        F.regexp_replace(line, rf"\t{_CAPITALISED_PATTERN}[^\t]*+", f"\t{NAME}")
    )
    line = F.regexp_replace(line, r"\t\p{N}[^\t]*+", f"\t{NUMBER}")
    unit_pattern = rf"\t(?:({NUMBER}\t)(?:{'|'.join(UNITS)})s?(?![^\t])|\p{{Sc}})"
    return F.slice(
        F.split(F.regexp_replace(line, unit_pattern, f"\t$1{UNIT}"), "\t"),
        2,
        F.size(tokens),
    )


def _match_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int,
    min_coverage: float,
    token_threshold: int,
    max_broadcast_windows: int,
) -> DataFrame:
    index = checkpoint(compact_partitions(_build_item_windows(benchmark, window)))
    width_counts = dict(index.groupBy(F.size("item_values")).count().collect())
    tokenised = documents.select(
        *document_key(documents), "doc_id", tokens_of(F.col("text")).alias("tokens")
    )
    windows = _explode_windows(
        tokenised, F.explode(F.lit(sorted(width_counts) or [window])), window
    )
    if sum(width_counts.values()) <= max_broadcast_windows:
        # Prefilter with a broadcast join so that only matching windows are shuffled.
        windows = windows.join(F.broadcast(index.select("key").distinct()), "key")
    matches = windows.drop("shape").join(index.hint("merge"), "key")

    pair_keys = [*DOCUMENT_KEY, "doc_id", "item_id"]
    matched_tokens = F.size(_collect_array_union("covered"))
    version_scores = (
        _aggregate_alignments(matches, [*pair_keys, "version", "item_tokens"])
        .groupBy(*pair_keys, "version", "item_tokens")
        .agg(
            (F.size(_collect_array_union("matching")) / F.col("item_tokens")).alias(
                "fit"
            ),
            (matched_tokens / F.col("item_tokens")).alias("coverage"),
            matched_tokens.alias("matched_tokens"),
            F.size(_collect_array_union("changed")).alias("changed_slots"),
        )
    )
    # Evaluate the version with the best template match, even if its slots are inconsistent.
    best = F.max(F.struct("fit", "coverage", "matched_tokens", "changed_slots")).alias(
        "best"
    )
    is_leak = (F.col("coverage") >= min_coverage) | (
        F.col("matched_tokens") >= token_threshold
    )
    return (
        version_scores.groupBy(pair_keys)
        .agg(best)
        .select(*pair_keys, "best.*")
        .drop("fit")
        .filter(is_leak)
    )


def _build_item_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Build windows for each item ``version``: original, and case-folded (no name slots)."""
    text = F.col("text")
    case_variants = F.array(
        *map(tokens_of, (text, F.lower(text), F.lower(F.upper(text))))
    )
    items = (
        benchmark.select("item_id", F.explode(case_variants).alias("tokens"))
        .distinct()
        .withColumns({"version": F.xxhash64("tokens"), "item_tokens": F.size("tokens")})
        .filter(F.col("item_tokens") >= _MIN_ITEM_TOKENS)
    )
    windows = _explode_windows(items, F.least("item_tokens", F.lit(window)), window)
    return windows.withColumnsRenamed(
        {"position": "item_position", "values": "item_values"}
    )


def _explode_windows(tokenised: DataFrame, width: Column, max_width: int) -> DataFrame:
    """Explode ``tokens`` into windows with ``position``, ``values``, ``shape`` and join ``key``."""
    last_start = F.greatest(F.size("tokens") - F.col("width") + 1, F.lit(1))
    num_slots = reduce(
        add,
        (
            F.get("shape", i).startswith("<").eqNullSafe(True).cast("int")
            for i in range(max_width)
        ),
    )
    join_key = F.when(
        F.size("shape") - num_slots >= _MIN_FIXED_WORDS, F.xxhash64("shape")
    ).otherwise(F.xxhash64(F.lower(F.concat_ws("\t", "values"))))
    return (
        tokenised.withColumn("template", to_template(F.col("tokens")))
        .withColumn("width", width)
        .withColumn("position", F.explode(F.sequence(F.lit(1), last_start)))
        .withColumn("shape", F.slice("template", "position", "width"))
        .withColumn("values", F.slice("tokens", "position", "width"))
        .withColumn("key", join_key)
        .drop("tokens", "template", "width")
    )


def _aggregate_alignments(matches: DataFrame, group_keys: list[str]) -> DataFrame:
    """Aggregate the ``covered`` item positions and ``changed`` slot values for each alignment.

    If an alignment is inconsistent, only its literally matching windows count.
    """
    aligned_tokens = F.arrays_zip("shape", "item_values", "values")
    bindings = F.transform(
        F.filter(aligned_tokens, lambda token: token["shape"].isin(*SLOTS)),
        lambda slot: F.struct(
            F.lower(slot["item_values"]).alias("old"),
            F.lower(slot["values"]).alias("new"),
        ),
    )
    changes = F.filter("bindings", lambda binding: binding["old"] != binding["new"])
    positions = F.sequence(
        "item_position", F.col("item_position") + F.size("shape") - 1
    )
    alignments = (
        matches.withColumn("bindings", bindings)
        .groupBy(*group_keys, F.col("position") - F.col("item_position"))
        .agg(
            _collect_array_union("bindings").alias("bindings"),
            _collect_array_union(positions).alias("matching"),
            _collect_array_union(F.when(F.size(changes) == 0, positions)).alias(
                "literal"
            ),
        )
    )
    is_consistent = F.size("bindings") == F.size(F.array_distinct("bindings.old"))
    return alignments.select(
        *group_keys,
        "matching",
        F.when(is_consistent, F.col("matching"))
        .otherwise(F.col("literal"))
        .alias("covered"),
        F.when(is_consistent, changes["old"]).alias("changed"),
    )


def _collect_array_union(arrays: Column | str) -> Column:
    return F.array_distinct(F.flatten(F.collect_set(arrays)))
