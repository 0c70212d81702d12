"""Incremental secret scanning that never applies the same rule to the same content twice.

Each document version is a content-addressed blob, keyed by the SHA-256 of its text. A ledger
records which rule versions have scanned each blob, along with their findings. A scan processes only
the (blob, rule) pairs missing from the ledger, appends them, and joins the findings back to all rows
with that blob. A new snapshot therefore scans only new content, and a new or edited rule requires
one pass of that rule.

The ledger stores offsets, never the secrets themselves.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    coalesce,
    col,
    collect_list,
    collect_set,
    flatten,
    inline,
    lit,
    lower,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from grantlake.llm.documents import text_or_empty
from grantlake.llm.secret_rules import DEFAULT_RULES, Rule
from grantlake.operators.joins import salted_lookup
from grantlake.session import stash
from grantlake.sinks.versions import VersionedFolder

_FINDING_TYPE = pa.struct({"rule": pa.string(), "start": pa.int64(), "end": pa.int64()})
_LEDGER_ENTRY_SCHEMA = pa.schema(
    {
        "blob": pa.binary(),
        "rules": pa.list_(pa.string()),
        "findings": pa.list_(_FINDING_TYPE),
    }
)


class ScanLedger:
    """A log of completed blob scans. Supports one writer at a time and commits scans atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, path)

    def entries(self) -> DataFrame:
        """Return one row per scan of a ``blob``, with the ``rules`` applied and their ``findings``."""
        schema = from_arrow_schema(_LEDGER_ENTRY_SCHEMA)
        locations = [version.location for version in self._folder.live()]
        if not locations:
            return self._spark.createDataFrame([], schema).where(lit(False))
        return self._spark.read.schema(schema).parquet(*locations)

    def append(self, entries: DataFrame) -> None:
        """Append a scan's entries. If the write fails partway, the ledger is unchanged."""
        version = self._folder.draft(entries.schema, partial=True)
        entries.write.parquet(version.location)
        self._folder.commit(version)


def scan_secrets(
    versions: DataFrame,
    ledger: ScanLedger,
    rules: Sequence[Rule] = DEFAULT_RULES,
    path: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return the ``path`` struct, ``blob`` digest and ``findings`` for each row of ``versions``.

    The ``path`` columns identify where a ``text`` came from, such as a file name and revision. Each
    finding has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Findings are sorted
    by start, then by the order of ``rules``. Ledger findings from other rules are excluded.

    Null text is treated as empty and has no findings. Paths may be null or duplicated; every input
    row gets its own result. Empty input produces empty output and leaves the ledger unchanged.
    """
    hashed = versions.select(
        struct(*path).alias("path"),
        unhex(sha2(text_or_empty(), 256)).alias("blob"),
        text_or_empty(),
    )
    blob_paths = stash(hashed.drop("text"))
    unscanned = stash(_find_unscanned_blobs(blob_paths, ledger.entries(), rules))
    if not unscanned.isEmpty():
        # Include the path in the join key to avoid skew from blobs with many duplicates.
        texts = hashed.join(unscanned, ["path", "blob"]).dropDuplicates(
            ["path", "blob"]
        )
        scan_fn = partial(_scan_batches, {rule.version: rule for rule in rules})
        ledger.append(
            texts.drop("path").mapInArrow(
                scan_fn, from_arrow_schema(_LEDGER_ENTRY_SCHEMA)
            )
        )

    with_findings = salted_lookup(
        blob_paths, stash(_collect_findings(ledger.entries(), rules)), ["blob"]
    )
    return with_findings.select(
        "path",
        lower(F.hex("blob")).alias("blob"),
        coalesce("findings", array()).alias("findings"),
    )


def _find_unscanned_blobs(
    blob_paths: DataFrame, entries: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return blobs not yet scanned by all ``rules``, each with its pending rules and one path."""
    applied_rules = entries.groupBy("blob").agg(
        flatten(collect_list("rules")).alias("seen")
    )
    pending_rules = array_except(_rule_versions(rules), coalesce("seen", array()))
    return (
        blob_paths.groupBy("blob")
        .agg(F.min("path").alias("path"))
        .join(applied_rules, "blob", "left")
        .select("path", "blob", pending_rules.alias("rules"))
        .where(size("rules") > 0)
    )


def _scan_batches(
    rules: dict[str, Rule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = (text.as_py() for text in batch["text"])
        findings = [
            [
                (version, *span)
                for version in pending_rules
                for span in rules[version].spans(text)
            ]
            for text, pending_rules in zip(texts, batch["rules"].to_pylist())
        ]
        yield pa.record_batch(
            [batch["blob"], batch["rules"], findings], schema=_LEDGER_ENTRY_SCHEMA
        )


def _collect_findings(entries: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Aggregate each blob's findings for the given rules across all of its scans."""
    ranked = (
        entries.select("blob", inline("findings"))
        .withColumn("rank", array_position(_rule_versions(rules), col("rule")))
        .where(col("rank") > 0)
    )
    kind = regexp_replace("rule", "@[0-9a-f]+$", "").alias("kind")
    sortable_finding = struct(
        "start", "rank", struct(kind, "start", "end").alias("finding")
    )
    findings = sort_array(collect_set(sortable_finding))["finding"]
    return ranked.groupBy("blob").agg(findings.alias("findings"))


def _rule_versions(rules: Sequence[Rule]) -> Column:
    return lit([rule.version for rule in rules]).cast("array<string>")
