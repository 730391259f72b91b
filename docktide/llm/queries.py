"""Predefined queries, each applying one operator to a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docktide.llm.chat import render_chat_perspectives
from docktide.llm.decontamination import find_leaks
from docktide.llm.hamming_search import find_nearest_codes, binarize_vector
from docktide.llm.language import LanguageModel
from docktide.llm.near_duplicates import cluster_near_duplicates
from docktide.llm.quality import QualityModel
from docktide.llm.repeated_passages import remove_repeated_spans
from docktide.llm.tokenization import Tokenizer
from docktide.llm.toxicity import ToxicityModel
from docktide.session import broadcast_if_small

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.5


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items each document contains, verbatim or with different values."""
    return find_leaks(
        read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out 25% of the documents from training."""
    documents = read(spark, data_dir, "documents")
    model = fit_quality(documents, read(spark, data_dir, "labels"))
    scored = documents.select(
        "doc_id", _is_held_out(4, 2), model.score("text").alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= QUALITY_THRESHOLD).cast("int")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and flag toxic sentences, holding out 20% from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(5, 0)
    labels = (
        read(spark, data_dir, "labels")
        .filter(~held_out)
        .selectExpr("doc_id", "toxic AS label")
    )
    model = ToxicityModel.fit(
        documents.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
    )
    assessed = documents.select(
        "doc_id", held_out, model.assess("text", TOXICITY_THRESHOLD).alias("found")
    )
    predicted = (
        (F.col("found.score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    )
    return assessed.select(
        "doc_id", "held_out", "found.score", predicted, "found.offending"
    )


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long, previously seen spans from each document and report their offsets."""
    return remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and segments, holding out 25% from training."""
    documents = read(spark, data_dir, "documents")
    held_out = _is_held_out(4, 2)
    model = LanguageModel.fit(
        documents.filter(~held_out).selectExpr("text", "lang AS label")
    )
    identified = documents.select(
        "doc_id", held_out, model.identify("text").alias("found")
    )
    return identified.selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score", "found.segments"
    )


def token_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and check that the ids decode to its text."""
    return Tokenizer.load().tokenize(read(spark, data_dir, "documents"))


def chat_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each conversation from each participant's perspective, with a loss mask."""
    return render_chat_perspectives(read(spark, data_dir, "conversations"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 10 nearest neighbours by sign-bit Hamming distance for each id divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    codes = embeddings.select(
        F.col("vec_id").alias("id"), binarize_vector("embedding").alias("code")
    )
    return find_nearest_codes(codes, codes.filter("id % 20 = 0"), k=10)


def fit_quality(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit the quality model on the training split, using positive labels only."""
    training = documents.select("doc_id", "text").filter(~_is_held_out(4, 2))
    positive_ids = broadcast_if_small(labels.filter("quality = 1").select("doc_id"))
    return QualityModel.fit(
        training.join(positive_ids, "doc_id", "left_semi"), training
    )


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def _is_held_out(num_folds: int, fold: int) -> Column:
    return (
        (F.crc32(F.col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
