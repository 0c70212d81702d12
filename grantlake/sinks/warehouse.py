"""A file-based warehouse of Parquet tables, organised in layers and mirrored in Spark's catalog."""

import logging
import uuid
from collections.abc import Iterator, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from grantlake.session import new_scratch_path, run_concurrently
from grantlake.sinks.versions import Version, VersionedFolder
from grantlake.storage import Folder

LAYERS = ("bronze", "raw", "silver", "gold")

log = logging.getLogger(__name__)


class Warehouse:
    """A collection of relations named ``layer.name``, each replaced atomically.

    The folder is the source of truth, so a new process needs no persistent metastore. Relations
    are registered as ``<prefix>layer.name``, which lets multiple warehouses share a catalog.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = Folder(spark, root).qualified_path()
        self.prefix = prefix

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty scratch warehouse in the cluster's shared folder."""
        return cls(
            spark,
            new_scratch_path(spark, "warehouse"),
            f"scratch_{uuid.uuid4().hex[:8]}_",
        )

    def publish(
        self, relation: str, df: DataFrame, run_id: str | None = None
    ) -> DataFrame:
        """Replace a table with ``df`` and return the stored table."""
        self.commit(relation, self.write_draft(relation, df, run_id))
        return self.read(relation)

    def publish_all(
        self, tables: Mapping[str, DataFrame], run_id: str | None = None
    ) -> None:
        """Write tables concurrently, then commit them in order once all writes have succeeded."""
        for relation, draft in zip(tables, list(self._drafts(tables, run_id))):
            self.commit(relation, draft)

    def publish_each(
        self, tables: Mapping[str, DataFrame], run_id: str | None = None
    ) -> None:
        """Write tables concurrently and commit them in order, stopping at the first failure."""
        for relation, draft in zip(tables, self._drafts(tables, run_id), strict=True):
            self.commit(relation, draft)

    def write_draft(
        self, relation: str, df: DataFrame, run_id: str | None = None, **tags: object
    ) -> Version:
        """Write a table's next version without making it visible to readers."""
        self._require_unmanaged(self.catalog_name(relation))
        draft = self.versions(relation).draft(
            df.schema.toNullable(), run_id=run_id, **tags
        )
        df.write.parquet(draft.location)
        return draft

    def commit(self, relation: str, draft: Version) -> None:
        """Commit a fully written draft as the relation's current version."""
        self.versions(relation).commit(draft)
        self._register(relation, draft)
        log.info("published %s", self.catalog_name(relation))

    def publish_view(
        self, relation: str, table: str, run_id: str | None = None
    ) -> None:
        """Create or replace a view that selects all rows and columns of ``table``."""
        schema = self.versions(table).current().schema
        self.commit(
            relation,
            self.versions(relation).draft(schema, run_id=run_id, view_of=table),
        )

    def read(self, relation: str) -> DataFrame:
        """Read a snapshot of a relation. Later commits do not affect the returned DataFrame."""
        version = self.versions(relation).current()
        if "view_of" not in version.tags:
            return version.read_parquet(self.spark)
        self._register(relation, version)
        return self.spark.table(self.catalog_name(relation))

    def exists(self, relation: str) -> bool:
        """Return whether a relation has been published."""
        return self.versions(relation).exists()

    def published_by(self, relation: str) -> str | None:
        """Return the id of the run that last published a relation, if one was recorded."""
        return (
            self.versions(relation).current().tags["run_id"]
            if self.exists(relation)
            else None
        )

    def relations(self) -> list[str]:
        """List the published relations in layer order."""
        return [relation for relation in self._outputs(LAYERS) if self.exists(relation)]

    def attach(self) -> None:
        """Register every published relation in this session's catalog, for use in SQL."""
        for relation in self.relations():
            self._register(relation, self.versions(relation).current())

    def unused_folders(self) -> list[str]:
        """List superseded and failed versions of tables and file outputs, without deleting them."""
        outputs = self._outputs(Folder(self.spark, self.root).names())
        return [path for output in outputs for path in self.versions(output).unused()]

    def catalog_name(self, relation: str) -> str:
        """Return a relation's name in the Spark catalog."""
        return self.prefix + relation

    def path(self, name: str) -> str:
        """Return the folder of a relation, or of a file output such as ``landing.awards``."""
        return f"{self.root}/{name.replace('.', '/')}"

    def versions(self, name: str) -> VersionedFolder:
        """Return the versioned folder of a relation or file output."""
        return VersionedFolder(self.spark, self.path(name))

    def _drafts(
        self, tables: Mapping[str, DataFrame], run_id: str | None
    ) -> Iterator[Version]:
        write_actions = [
            partial(self.write_draft, name, df, run_id) for name, df in tables.items()
        ]
        return run_concurrently(self.spark, write_actions)

    def _outputs(self, namespaces: Sequence[str]) -> list[str]:
        folders = {
            namespace: Folder(self.spark, self.path(namespace))
            for namespace in namespaces
        }
        return [
            f"{namespace}.{name}"
            for namespace, folder in folders.items()
            for name in folder.names()
        ]

    def _register(self, relation: str, version: Version) -> None:
        layer = relation.partition(".")[0]
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.prefix}{layer} LOCATION :path",
            {"path": self.path(layer)},
        )
        name = self.catalog_name(relation)
        if base_table := version.tags.get("view_of"):
            self._register(base_table, self.versions(base_table).current())
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {name} WITH SCHEMA EVOLUTION"
                f" AS SELECT * FROM {self.catalog_name(base_table)}"
            )
        else:
            self._register_table(name, version)

    def _require_unmanaged(self, name: str) -> None:
        """Raise if ``name`` is a managed table, since dropping it would delete its files."""
        catalog = self.spark.catalog
        if catalog.tableExists(name) and catalog.getTable(name).tableType == "MANAGED":
            raise ValueError(f"{name} is not a warehouse table; choose another prefix")

    def _register_table(self, name: str, version: Version) -> None:
        sql_args = {"path": version.location}
        if self.spark.catalog.tableExists(name):
            self._require_unmanaged(name)
            if self.spark.table(name).schema == version.schema:
                self.spark.sql(f"ALTER TABLE {name} SET LOCATION :path", sql_args)
                return
            self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE {name} ({version.schema.toDDL()}) USING parquet LOCATION :path",
            sql_args,
        )
