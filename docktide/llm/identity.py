"""A composite key that identifies documents whose IDs may be null or duplicated.

Rows with the same ID and text are the same document. Rows that share an ID but differ in text are
distinct documents, and rows with a null ID sort last.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from docktide.session import broadcast_if_small

DOCUMENT_KEY = ["rank", "variant"]

_MAX_RANK = 2**63 - 1


def document_key(documents: DataFrame) -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns, which are never null and sort documents by ID."""
    return [
        F.coalesce(documents["doc_id"].cast("bigint"), F.lit(_MAX_RANK)).alias("rank"),
        F.xxhash64(documents["text"]).alias("variant"),
    ]


def semi_join_keys(documents: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is in ``stored_keys``."""
    return _join_on_document_key(documents, stored_keys, "left_semi")


def anti_join_keys(documents: DataFrame, stored_keys: DataFrame) -> DataFrame:
    """Return the rows of ``documents`` whose key is not in ``stored_keys``."""
    return _join_on_document_key(documents, stored_keys, "left_anti")


def _join_on_document_key(
    documents: DataFrame, stored_keys: DataFrame, how: str
) -> DataFrame:
    keys = broadcast_if_small(stored_keys.select(DOCUMENT_KEY))
    rank, variant = document_key(documents)
    return documents.join(
        keys, (rank == keys["rank"]) & (variant == keys["variant"]), how
    )
