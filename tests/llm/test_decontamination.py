"""Test that leak detection matches verbatim copies and only consistent value substitutions."""

from random import Random

import pytest
from pyspark.sql import functions as F

from docktide.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    to_template,
    tokens_of,
)
from tests import builders
from tests.llm import prose

# Synthetic benchmark data.
QUESTION_TEMPLATE = (
    "If {} walks {} to the market every morning and then {} carries {} baskets back along the"
    " river, how far does {} walk with the baskets in one week?"
)
ITEMS = [
    (1, QUESTION_TEMPLATE.format("Tom", "3 km", "Tom", 12, "Tom")),
    (2, "why do the tides turn?"),
    (3, "1 2 3 5 8 13 21 34 55 89"),
    (4, "yes"),
    (5, None),
    (6, ""),
]


def benchmark(spark, items):
    return builders.table(spark, "item_id bigint, text string", items)


def test_numbers_names_and_units_become_typed_slots(spark):
    text = F.lit("The fee is $1,200.50 for Mary Ann, who ran 5km in 2 HOURS; km stays.")
    assert " ".join(spark.range(1).select(to_template(tokens_of(text))).first()[0]) == (
        "the fee is <unit> <number> for <name> who ran <number> <unit> in <number> <unit> km stays"
    )


@pytest.mark.parametrize("max_broadcast_windows", [10_000, 0])
def test_detects_items_with_consistent_substitutions(spark, max_broadcast_windows):
    texts = [
        f"{prose.text(1, 20_000)} {ITEMS[0][1]} More.",
        QUESTION_TEMPLATE.format("Ana Luz", "17.5 miles", "Ana Luz", 4, "Ana Luz"),
        ITEMS[0][1].upper().replace(" ", "\n"),
        QUESTION_TEMPLATE.format("Ana", "9 miles", "Bob", 4, "Cyd"),
        "So, why do the tides turn",
        "1, 2, 3, 5, 8, 13, 21, 34, 55, 89",
        "2 4 6 8 10 12 14 16 18 20 22",
        "yes",
        "to the market every morning and then nothing",
        # The substitutions are also inconsistent here, but half of the item matches verbatim.
        QUESTION_TEMPLATE.format("Ana", "9 km", "Bob", 4, "Cyd"),
    ]
    leaks_df = find_leaks(
        prose.documents(spark, enumerate(texts)),
        benchmark(spark, ITEMS * 2),
        max_broadcast_windows=max_broadcast_windows,
    )
    assert sorted(
        leaks_df.select("doc_id", "item_id", "coverage", "changed_slots").collect()
    ) == [
        (0, 1, 1.0, 0),
        (1, 1, 1.0, 4),
        (2, 1, 1.0, 0),
        (4, 2, 1.0, 0),
        (5, 3, 1.0, 0),
        (9, 1, 16 / 31, 0),
    ]


def test_partial_overlaps_match_brute_force(spark):
    rng = Random(4)
    items = [prose.words(seed, 20 + 5 * seed) for seed in range(10)]
    texts = [
        prose.words(50 + seed, 30)
        + rng.choice(items)[rng.randrange(15) :][: rng.randrange(40)]
        for seed in range(80)
    ]
    expected = []
    for doc_id, words in enumerate(texts):
        ngrams = {tuple(words[start : start + 8]) for start in range(len(words) - 7)}
        for item_id, item in enumerate(items):
            starts = [
                start
                for start in range(len(item))
                if tuple(item[start : start + 8]) in ngrams
            ]
            matched_tokens = len(
                {start + offset for start in starts for offset in range(8)}
            )
            if matched_tokens >= min(25, len(item) / 2):
                expected.append((doc_id, item_id, matched_tokens))
    leaks_df = find_leaks(
        prose.documents(spark, enumerate(map(" ".join, texts))),
        benchmark(spark, list(enumerate(map(" ".join, items)))),
    )
    assert len(expected) > 10
    assert (
        sorted(leaks_df.select("doc_id", "item_id", "matched_tokens").collect())
        == expected
    )


def test_handles_edge_case_rows_and_empty_tables(spark, capsys):
    clean_rows = [(1, None), (2, ""), (3, "fine"), (3, "fine"), (None, "fine")]
    contaminated_rows = [(3, ITEMS[0][1]), (None, ITEMS[0][1]), (None, ITEMS[0][1])]
    docs_df = prose.with_conflicting_columns(
        prose.documents(spark, clean_rows + contaminated_rows)
    )
    benchmark_df = prose.with_conflicting_columns(
        benchmark(spark, [(None, ITEMS[0][1])])
    )
    expected = [(*row, *prose.CONFLICTING_COLUMNS) for row in clean_rows]
    assert prose.collect_sorted(
        drop_contaminated(docs_df, benchmark_df)
    ) == prose.collect_sorted(expected)
    assert drop_contaminated(docs_df, benchmark(spark, [])).count() == 8
    assert find_leaks(prose.documents(spark, []), benchmark_df).isEmpty()

    find_leaks(docs_df, benchmark_df).explain()
    assert "Python" not in capsys.readouterr().out
