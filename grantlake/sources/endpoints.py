"""Statistics API source with endpoints templated by state, municipality and school network."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_replace,
    replace,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from grantlake.functions.http import is_error
from grantlake.functions.json_records import flatten_records
from grantlake.operators.joins import salted_lookup_all
from grantlake.operators.rows import latest_per_key
from grantlake.session import get_shuffle_partitions
from grantlake.sources.payloads import classify_payloads, get_latest_payloads
from grantlake.sources.tables import conform_to_schema, read_table
from grantlake.storage import Folder

# The school networks that fill the {rede} placeholder.
NETWORKS = ("municipal", "estadual", "federal", "publica")

PLACEHOLDERS = ("uf", "municipio", "rede")
MAX_BROADCAST_PLACES = 100_000


def expand_templates(
    templates: DataFrame,
    states: DataFrame,
    municipalities: DataFrame,
    max_broadcast_places: int = MAX_BROADCAST_PLACES,
) -> DataFrame:
    """Expand each template into requests according to its three ``per_`` flags.

    A placeholder whose flag is off stays in the path, which is then flagged as ``unresolved``.
    """
    scope = (
        when(col("per_municipio"), "municipio").when(col("per_uf"), "uf").otherwise("")
    )
    scoped_templates = templates.filter(isnotnull("path")).withColumn("scope", scope)
    networks = when(col("per_rede"), lit(list(NETWORKS)))
    requests = (
        _join_places(
            scoped_templates,
            _build_places(states, municipalities),
            max_broadcast_places,
        )
        .withColumn("uf", when(col("per_uf"), col("uf")))
        .withColumn("rede", explode_outer(networks))
    )
    path = _fill_placeholders(col("path"))
    unresolved = path.contains("{").alias("unresolved")
    return requests.select(
        "endpoint_id", "name", *PLACEHOLDERS, path.alias("path"), unresolved
    )


def parse_latest_responses(responses: DataFrame) -> DataFrame:
    """Return the size in ``bytes`` and the ``records`` of each path's latest response.

    ``records`` is null if the request failed or the body is invalid.
    """
    body = when(~is_error(col("status")), col("body"))
    return latest_per_key(responses, ["path"], "fetched_at", "response_id").select(
        "path",
        zeroifnull(octet_length("body")).alias("bytes"),
        flatten_records(body).alias("records"),
    )


def read_fallback_files(sources: DataFrame, folder: str) -> DataFrame:
    """Read the sources' fallback files under ``folder`` into the ``file_payloads`` schema."""
    spark = sources.sparkSession
    root = Folder(spark, folder).qualified_path()
    files = spark.read.load(root, "binaryFile", recursiveFileLookup=True)
    path = concat(lit(f"{root}/"), regexp_replace("fallback_path", r"\A(\.?/)+", ""))
    fallback_paths = sources.select(
        col("fallback_path").alias("url"), path.alias("path")
    ).distinct()
    # Use negative IDs to avoid collisions with recorded downloads.
    payload_cols = {
        "payload_id": xxhash64("url").bitwiseOR(-(2**63)),
        "fetched_at": col("modificationTime"),
        "status": lit(200),
        "content_type": lit(None),
        "encoding": lit(None),
    }
    return conform_to_schema(
        files.join(fallback_paths, "path").withColumns(payload_cols), "file_payloads"
    )


def choose_origins(
    sources: DataFrame, payloads: DataFrame, fallbacks: DataFrame
) -> DataFrame:
    """Pick each stored source's URL if its latest download is usable, else its fallback file."""

    def get_usable(downloads: DataFrame) -> DataFrame:
        return (
            get_latest_payloads(classify_payloads(downloads).drop("content"))
            .filter(col("usable") & (col("url") != ""))
            .select(
                "url", struct(col("url").alias("location"), "payload_id", "size_bytes")
            )
        )

    candidates = {
        "primary": ("list_url", payloads),
        "fallback": ("fallback_path", fallbacks),
    }
    resolved = salted_lookup_all(
        sources,
        [
            (get_usable(df).toDF(key, name), [key])
            for name, (key, df) in candidates.items()
        ],
    )
    origin = coalesce(
        *(when(isnotnull(name), name) for name in candidates), lit("none")
    )
    return resolved.withColumn("chosen", coalesce(*candidates)).select(
        "source_id", "name", origin.alias("origin"), "chosen.*"
    )


def endpoint_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the requests generated by the configured endpoint templates."""
    table_names = ("endpoint_templates", "federal_states", "municipalities")
    return expand_templates(
        *(read_table(spark, data_dir, name) for name in table_names)
    )


def endpoint_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each configured endpoint's origin: ``primary``, ``fallback`` or ``none``."""
    payloads = read_table(spark, data_dir, "file_payloads")
    return choose_origins(
        read_table(spark, data_dir, "endpoint_sources"), payloads, payloads
    )


def _build_places(states: DataFrame, municipalities: DataFrame) -> DataFrame:
    """List the places in each scope. Unscoped templates match a single row with null codes."""
    nationwide = states.sparkSession.range(1, numPartitions=1).select(
        lit("").alias("scope")
    )
    return (
        municipalities.select(lit("municipio").alias("scope"), "uf", "municipio")
        .unionByName(
            states.select(lit("uf").alias("scope"), "uf"), allowMissingColumns=True
        )
        .unionByName(nationwide, allowMissingColumns=True)
    )


def _join_places(
    templates: DataFrame, places: DataFrame, max_broadcast_rows: int
) -> DataFrame:
    if places.count() <= max_broadcast_rows:
        return templates.join(broadcast(places), "scope")
    # Salt the join key: with only three scopes, a shuffle join would use at most three tasks.
    num_salts = get_shuffle_partitions(templates.sparkSession)
    return templates.withColumn(
        "slice", explode(sequence(lit(0), lit(num_salts - 1)))
    ).join(
        places.withColumn("slice", pmod(F.hash("uf", "municipio"), lit(num_salts))),
        ["scope", "slice"],
    )


def _fill_placeholders(path: Column) -> Column:
    for name in PLACEHOLDERS:
        placeholder = lit(f"{{{name}}}")
        path = replace(path, placeholder, coalesce(name, placeholder))
    return path
