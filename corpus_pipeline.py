"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage takes a session, the previous stage's output, and the data directory containing the
``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
regardless of their names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.decontamination import drop_contaminated
from docktide.llm.near_duplicates import drop_near_duplicates
from docktide.llm.queries import QUALITY_THRESHOLD, fit_quality, read
from docktide.llm.repeated_passages import drop_repeated_passages
from docktide.llm.tokenization import Tokenizer
from docktide.session import materialize, workspace


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents the quality classifier rejects, including null text and text with no words."""
    model = fit_quality(docs, read(spark, sf_dir, "labels"))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per group of exact or near duplicates. Null text is kept."""
    return drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove later occurrences of long passages and drop documents left empty as a result.

    Null, empty and short texts are unchanged. ``n_chars`` is recomputed if present.
    """
    deduplicated = drop_repeated_passages(docs)
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (null for null text) and whether they decode back to its text."""
    return Tokenizer.load().tokenize(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_dedup", keep_one_per_class),
    ("substring_dedup", cut_repeats),
    ("decontamination", decontaminate),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing the output of each."""
    docs = read(spark, sf_dir, "documents")
    *upstream_stages, final_stage = (stage for _, stage in STAGES)
    with workspace(spark) as store:
        for stage in upstream_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
