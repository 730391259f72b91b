"""Test that captures are evaluated against the rules as of fetch time. All URLs are synthetic."""

from datetime import timedelta
from random import Random

from docktide.llm.url_filter import evaluate_captures, validity_intervals
from tests import builders
from tests.builders import HOUR, NOON
from tests.comparing import rows_of

DAY = timedelta(days=1)


def entries(spark, rows):
    schema = "pattern string, action string, effective_at timestamp, category string"
    return builders.table(spark, schema, rows)


def build_captures(spark, rows):
    indexed_rows = [(index, *row) for index, row in enumerate(rows)]
    return builders.table(
        spark, "n int, url string, fetched_at timestamp", indexed_rows
    )


def test_builds_validity_intervals_from_rules(spark):
    rules = [
        ("A.test", "block", NOON),
        ("a.test.", "allow", NOON),
        ("a.test/", "remove", NOON + HOUR),
    ]
    rules += [
        ("http://a.test", "allow", NOON + 2 * HOUR),
        ("a.test", "block", NOON + 9 * DAY),
    ]
    invalid_rules = [(None, "block", NOON), ("", "block", NOON), ("b.test", None, NOON)]
    invalid_rules += [("b.test", "maybe", NOON), ("b.test", "block", None)]
    assert rows_of(
        validity_intervals(entries(spark, rules * 2 + invalid_rules)).drop("category")
    ) == [
        ("a.test", "allow", NOON + 2 * HOUR, NOON + 9 * DAY),
        ("a.test", "block", NOON, NOON + HOUR),
        ("a.test", "block", NOON + 9 * DAY, None),
    ]


def test_results_match_replaying_rule_history_per_capture(spark):
    rng = Random(7)
    # Ordered from most to least specific.
    patterns = ["x.a.test/p", "x.a.test", "a.test/p/q", "a.test/p", "a.test", "b.test"]
    rules = [
        (pattern, rng.choice(["block", "allow", "remove"]), NOON + hours * HOUR)
        for pattern in patterns
        for hours in rng.sample(range(200), 9)
    ]
    hosts = ["a.test", "x.a.test", "y.x.a.test", "xa.test", "b.test"]
    paths = ["", "/p", "/p/q/r", "/pq"]
    captures = [
        (rng.choice(hosts), rng.choice(paths), NOON + rng.randrange(-9, 260) * HOUR)
        for _ in range(600)
    ]

    def replay_rules(host, path, fetched_at):
        for pattern in patterns:
            domain, slash, prefix = pattern.partition("/")
            if f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
                f"{slash}{prefix}/"
            ):
                history = [
                    (effective_at, action)
                    for p, action, effective_at in rules
                    if p == pattern and effective_at <= fetched_at
                ]
                if history and max(history)[1] != "remove":
                    return max(history)[1] == "block", pattern
        return False, None

    captures_df = build_captures(
        spark,
        [(f"https://{host}{path}", fetched_at) for host, path, fetched_at in captures],
    )
    result_df = evaluate_captures(captures_df, entries(spark, rules)).select(
        "n", "blocked", "rule"
    )
    assert sorted(result_df.collect()) == [
        (n, *replay_rules(*capture)) for n, capture in enumerate(captures)
    ]


def test_handles_edge_case_captures_and_empty_tables(spark):
    rules_df = entries(spark, [("a.test", "block", NOON, "spam")])
    blocked_urls = [
        "HTTP://me:pw@WWW.A.Test.:8080?q#f",
        "a.test",
        "//" + "x." * 9000 + "a.test" + "/y" * 9000,
    ]
    allowed_urls = [
        None,
        "",
        "not a url",
        "http://a.test@b.test/",
        "http://b.test/?to=a.test",
        "http://[::1]",
    ]
    captures = [(url, NOON) for url in blocked_urls * 2 + allowed_urls] + [
        ("a.test", None)
    ]
    captures_df = build_captures(spark, captures).selectExpr(
        "*", "1 AS day", "2 AS row", "3 AS rule", "4 AS verdict"
    )
    actual = sorted(
        evaluate_captures(captures_df, rules_df)
        .select("n", "category", "day", "row")
        .collect()
    )
    assert actual == [
        (n, "spam" if n < 6 else None, 1, 2) for n in range(len(captures))
    ]
    assert evaluate_captures(captures_df, entries(spark, [])).filter(
        "NOT blocked"
    ).count() == len(captures)
    assert evaluate_captures(build_captures(spark, []), rules_df).isEmpty()
