"""Shared definitions of document text, words and keys for all corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from grantlake.session import stash

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def document_id(column: str = "doc_id") -> Column:
    """Return the document id as a 64-bit integer."""
    return col(column).cast("bigint").alias("doc_id")


def text_or_empty(column: str = "text") -> Column:
    """Return the document text, replacing null with an empty string."""
    return coalesce(col(column).cast("string"), lit("")).alias("text")


def document_key(*extra_cols: str) -> Column:
    """Build the compact ``identity`` key used to join results back to their documents.

    The key is never null. Rows with a duplicate or null id are distinguished by a hash of their
    text and any ``extra_cols``. Exact duplicates share a key and therefore get the same result.
    """
    content_hash = xxhash64(text_or_empty(), *extra_cols).alias("content")
    return struct(document_id(), content_hash).alias("identity")


def with_document_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Nest each row in a ``document`` struct to avoid name collisions, and add its key."""
    return docs.select(struct("*").alias("document"), document_key(*extra_cols))


def exclude_documents(
    docs: DataFrame, excluded: DataFrame, *extra_cols: str
) -> DataFrame:
    """Remove the documents whose ``identity`` key is in ``excluded``.

    The keys are materialized first so that Spark knows their size and can broadcast a small set
    instead of shuffling the text.
    """
    keys = stash(excluded.select("identity"))
    return (
        with_document_key(docs, *extra_cols)
        .join(keys, "identity", "left_anti")
        .select("document.*")
    )


def deterministic_uniform(seed: int, *columns: Column | str) -> Column:
    """Return a hash-based uniform value in (0, 1) that is stable across task retries and reruns."""
    bits = shiftrightunsigned(xxhash64(lit(seed), *columns), 12)
    return (bits + 0.5) / float(2**52)
