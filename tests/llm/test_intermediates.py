"""Test that small intermediate tables are compacted into few files without changing results."""

import pytest

from docktide.llm import intermediates
from docktide.llm.intermediates import compact_workspace, compact_partitions
from docktide.llm.near_duplicates import drop_near_duplicates
from docktide.llm.repeated_passages import drop_repeated_passages
from docktide.session import materialize
from tests.llm import prose


@pytest.fixture
def unmerged_partitions(set_conf):
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "11")


def test_small_table_is_compacted_to_one_file_per_core(spark, unmerged_partitions):
    with compact_workspace(spark) as checkpoint:
        ids_df = checkpoint(spark.range(1000).distinct())
        joined_df = checkpoint(ids_df.join(ids_df.hint("merge"), "id"))
        assert len(joined_df.inputFiles()) == spark.sparkContext.defaultParallelism
        assert sorted(joined_df.collect()) == [(n,) for n in range(1000)]


def test_large_table_is_not_repartitioned(spark, unmerged_partitions, monkeypatch):
    monkeypatch.setattr(intermediates, "INPUT_BYTES_PER_FILE", 100)
    df = spark.range(1000).distinct()
    assert compact_partitions(df) is df


def test_compaction_is_skipped_when_aqe_coalesces_partitions(spark, set_conf):
    set_conf("spark.sql.shuffle.partitions", "11")
    df = spark.range(1000).distinct()
    assert compact_partitions(df) is df


def test_deduplication_is_correct_with_compacted_tables(spark, unmerged_partitions):
    texts = {n: prose.text(n, 150) for n in range(40)}
    near_duplicates = {100 + n: f"{texts[n % 5]} Copy {n}." for n in range(30)}
    unique_text = prose.text(200, 150)
    partial_duplicates = {200: f"{unique_text} {texts[7]}"}
    df = materialize(
        prose.documents(spark, (texts | near_duplicates | partial_duplicates).items())
    )
    deduplicated_df = drop_repeated_passages(materialize(drop_near_duplicates(df)))
    assert sorted(deduplicated_df.collect()) == [*texts.items(), (200, unique_text)]
