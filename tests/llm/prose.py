"""Generators for synthetic test text in invented languages."""

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests import builders

SYLLABLES = {
    "north": "sk ald ur vin gar heim ot bj orn ul ka ne".split(),
    "south": "la mi ño ra ci ón be ta lu sa ka ne".split(),
    "east": "ки ра но ва ст ль до ми же пу ch ka".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = [
    "rank",
    "variant",
    "row",
    "cut",
    "node",
    "key",
    "ends",
    "score",
    "label",
    "odd.name",
]


def words(seed: int, word_count: int, language: str = "north") -> list[str]:
    rng = Random(f"{language}{seed}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(word_count)
    ]


def text(seed: int, word_count: int, language: str = "north") -> str:
    """Generate ``word_count`` words grouped into sentences."""
    rng = Random(seed)
    tokens = words(seed, word_count, language)
    sentences = []
    while tokens:
        sentence = [tokens.pop() for _ in range(min(len(tokens), rng.randint(5, 14)))]
        sentences.append(" ".join(sentence).capitalize() + ".")
    return " ".join(sentences)


def generate_low_quality_text(seed: int) -> str:
    """Generate all-caps text, repeated words or a pipe-separated menu, depending on ``seed``."""
    tokens = words(seed, 80)
    return [
        " ".join(f"{word.upper()}!!" for word in tokens),
        " ".join(word for word in tokens[:10] for _ in range(8)),
        " | ".join(tokens),
    ][seed % 3]


def documents(spark: SparkSession, rows) -> DataFrame:
    return builders.table(spark, "doc_id bigint, text string", list(rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def collect_sorted(rows) -> list[tuple]:
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
