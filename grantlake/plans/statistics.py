"""Load statistics API responses into the warehouse: CSV per endpoint name, bronze and gold."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    isnotnull,
    length,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from grantlake.functions import charsets
from grantlake.functions.json_records import flatten_records
from grantlake.models.enrolment import aggregate_enrolment
from grantlake.operators.joins import salted_lookup, salted_lookup_all
from grantlake.operators.records import collect_column_names, layouts
from grantlake.plans.load import full_refresh_from_parts
from grantlake.session import stash
from grantlake.sinks import landing
from grantlake.sinks.landed_tables import ENDPOINT_SCHEMAS, LandedTables
from grantlake.sinks.versions import VersionedFolder
from grantlake.sinks.warehouse import Warehouse
from grantlake.sources.endpoints import (
    parse_latest_responses,
    choose_origins,
    endpoint_fanout,
    read_fallback_files,
)
from grantlake.sources.tables import read_table

STATISTICS_LANDING = "landing.statistics"
ENROLMENT = "gold.matriculas"


def land_documents(
    document_refs: DataFrame,
    documents: DataFrame,
    path: str,
    part_bytes: int = landing.PART_BYTES,
) -> DataFrame:
    """Overwrite the ``name=<name>`` outputs at ``path`` and return the ``header`` of each ``name``.

    ``document_refs`` must be materialized; each row maps a ``document`` to a ``position`` within a
    ``name``. ``documents`` is the result of `materialize_documents`. No output is written for a
    name without a valid document.
    """
    metadata = salted_lookup(
        document_refs, documents.drop("records"), ["document"]
    ).filter(isnotnull("row_count"))
    metadata = stash(metadata.withColumnRenamed("name", "source"))
    source_layouts = stash(layouts(metadata))
    lookups = [
        (source_layouts, ["source"]),
        (documents.select("document", "records"), ["document"]),
    ]
    chunks = (
        salted_lookup_all(metadata.select("source", "position", "document"), lookups)
        .withColumn("parts", landing.part_count(col("source_bytes"), part_bytes))
        .withColumn("part", pmod(xxhash64("position"), "parts"))
    )
    lines = landing.render_csv_lines(col("records"), col("header"))

    headers = source_layouts.select(col("source").alias("name"), "header")
    output = VersionedFolder(document_refs.sparkSession, path)
    draft = output.draft(headers.schema)
    csv_chunks = chunks.withColumns({"name": col("source"), "lines": lines})
    landing.write_outputs(csv_chunks, draft.location, ["name"])
    output.commit(draft)
    return headers


def materialize_documents(parsed: DataFrame) -> DataFrame:
    """Materialize each ``document``, ``bytes`` and ``records``, adding column names and a row count."""
    metadata_columns = {
        "names": collect_column_names(col("records")),
        "row_count": array_size("records"),
    }
    return stash(parsed.withColumns(metadata_columns), bulky=True)


def extract_endpoints(
    requests: DataFrame, responses: DataFrame, path: str
) -> DataFrame:
    """Land the responses by endpoint name and return the request outcome counts for each name."""
    document_refs = stash(_get_path_uses(requests))
    documents = materialize_documents(_parse_response_documents(responses))
    land_documents(document_refs, documents, path)
    outcomes = salted_lookup(
        document_refs, documents.select("document", "bytes", "row_count"), ["document"]
    )
    return outcomes.groupBy("name").agg(
        count("*").alias("requests"),
        count("row_count").alias("succeeded"),
        (count("bytes") - count("row_count")).alias("failed"),
        (count("*") - count("bytes")).alias("unanswered"),
        zeroifnull(F.sum("row_count")).alias("row_count"),
    )


def endpoint_extract(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Land all configured endpoints' responses as CSV and report failed or unanswered requests."""
    warehouse = warehouse or Warehouse.scratch(spark)
    return extract_endpoints(
        endpoint_fanout(spark, data_dir),
        read_table(spark, data_dir, "endpoint_responses"),
        warehouse.path(STATISTICS_LANDING),
    )


def endpoint_refresh(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    fallback_dir: str | None = None,
) -> DataFrame:
    """Land each endpoint's responses or fallback, load them into bronze and describe the tables.

    A ``fallback_path`` refers to a file under ``fallback_dir``, or to a recorded download if
    ``fallback_dir`` is not set.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source_refs, source_documents = _resolve_sources(spark, data_dir, fallback_dir)
    responses = read_table(spark, data_dir, "endpoint_responses")
    headers = land_documents(
        stash(_get_path_uses(endpoint_fanout(spark, data_dir)).union(source_refs)),
        materialize_documents(
            _parse_response_documents(responses).union(source_documents)
        ),
        warehouse.path(STATISTICS_LANDING),
    )

    # Records with no leaf fields produce a file but no table.
    table_outputs = headers.filter(size("header") > 0).select(
        col("name").alias("slug"), landing.output_path(["name"]).alias("output")
    )
    parts = landing.read_parts(
        spark, warehouse.versions(STATISTICS_LANDING).current().location
    )
    tables = LandedTables(warehouse, ENDPOINT_SCHEMAS)
    full_refresh_from_parts(
        tables, landing.join_parts(parts, stash(table_outputs), ["output"])
    )
    return tables.describe().drop("column_no").withColumnRenamed("slug", "name")


def enrolment_gold(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Publish enrolment counts from the statistics API by state, network, year and stage."""
    enrolment = aggregate_enrolment(
        endpoint_fanout(spark, data_dir),
        parse_latest_responses(read_table(spark, data_dir, "endpoint_responses")),
        read_table(spark, data_dir, "federal_states"),
        read_table(spark, data_dir, "municipalities"),
    )
    return (warehouse or Warehouse.scratch(spark)).publish(ENROLMENT, enrolment)


def _get_path_uses(requests: DataFrame) -> DataFrame:
    document_key = concat(lit("path "), "path")
    named_requests = requests.filter(col("name") != "")
    return named_requests.select(
        "name", document_key.alias("position"), document_key.alias("document")
    ).distinct()


def _parse_response_documents(responses: DataFrame) -> DataFrame:
    document_key = concat(lit("path "), "path").alias("document")
    return parse_latest_responses(responses).select(document_key, "bytes", "records")


def _resolve_sources(
    spark: SparkSession, data_dir: str, fallback_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    """Return the sources' document references and documents. Shared downloads are parsed once."""
    sources = read_table(spark, data_dir, "endpoint_sources").filter(col("name") != "")
    all_payloads = fallbacks = payloads = read_table(spark, data_dir, "file_payloads")
    if fallback_dir:
        fallbacks = read_fallback_files(sources, fallback_dir)
        all_payloads = payloads.union(fallbacks)
    resolved_sources = stash(
        choose_origins(sources, payloads, fallbacks).filter(isnotnull("payload_id"))
    )

    document_key = concat(lit("payload "), "payload_id").alias("document")
    records = flatten_records(charsets.decode(col("content"), lit("utf-8")))
    referenced_payloads = all_payloads.join(
        resolved_sources.select("payload_id").distinct(), "payload_id"
    )
    return (
        resolved_sources.select(
            "name", concat(lit("source "), "source_id"), document_key
        ),
        referenced_payloads.select(
            document_key, zeroifnull(length("content")), records
        ),
    )
