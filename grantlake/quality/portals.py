"""Portal monitoring: catalog changes, download errors, duplicate files and endpoint coverage."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    explode,
    get,
    isnull,
    map_from_arrays,
    map_zip_with,
    sort_array,
    struct,
    to_date,
    transform,
    when,
)

from grantlake.functions.http import host, is_web_url
from grantlake.operators.joins import salted_lookup
from grantlake.operators.ordered import lag_value, scan_in_order
from grantlake.operators.rows import with_computed
from grantlake.session import materialize, stash
from grantlake.sources.catalogs import ACTIVE_FIELD, TEXT_FIELDS, parse_listings
from grantlake.sources.endpoints import parse_latest_responses, endpoint_fanout
from grantlake.sources.envelopes import ACCEPTED
from grantlake.sources.payloads import checksum, classify_payloads, get_latest_payloads
from grantlake.sources.tables import read_table

_COMPARED_FIELDS = sorted({ACTIVE_FIELD, *TEXT_FIELDS} - {"id"})


def diff_resources(responses: DataFrame) -> DataFrame:
    """Compare each accepted catalog response with its dataset's previous one, by resource id."""
    order_by = ["fetched_at", "response_id"]
    accepted = parse_listings(responses).filter(col("verdict") == ACCEPTED)
    crawls = stash(_with_entries(accepted).select("dataset_id", *order_by, "entries"))
    crawl_pairs = scan_in_order(
        crawls.drop("entries"),
        ["dataset_id"],
        order_by,
        previous_id=lag_value(col("response_id")),
    )
    entries = crawls.select("response_id", "entries")
    entry_pairs = map_zip_with(
        "before",
        "after",
        lambda _, old, new: struct(old.alias("old"), new.alias("new")),
    )
    old, new = col("sides.old"), col("sides.new")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = concat_ws(
        ",", *(when(old[f] != new[f], f) for f in _COMPARED_FIELDS)
    )
    return (
        crawl_pairs.join(entries.toDF("previous_id", "before"), "previous_id")
        .join(entries.toDF("response_id", "after"), "response_id")
        .select(
            "response_id",
            "dataset_id",
            explode(entry_pairs).alias("resource_id", "sides"),
        )
        .filter(~old.eqNullSafe(new))
        .withColumns(
            {
                "change_type": change_type,
                "changed_fields": when(old != new, changed_fields),
            }
        )
        .drop("sides")
    )


def summarize_daily_health(payloads: DataFrame) -> DataFrame:
    """Aggregate downloads by host and day. An error is ``recovered`` if its URL succeeded later."""
    downloads = materialize(
        classify_payloads(payloads)
        .filter(is_web_url(col("url")))
        .select("url", "fetched_at", "file_format", "usable", "size_bytes")
    )
    latest_successes = (
        downloads.filter("usable")
        .groupBy("url")
        .agg(F.max("fetched_at").alias("worked_at"))
    )
    is_error = col("file_format") == "error"
    return (
        salted_lookup(downloads, latest_successes, ["url"])
        .groupBy(
            host(col("url")).alias("host"), to_date("fetched_at").alias("fetch_date")
        )
        .agg(
            count("*").alias("requests"),
            count_distinct("url").alias("urls"),
            count_if(is_error).alias("errors"),
            count_if(col("file_format") == "html").alias("html_pages"),
            F.sum(when(col("usable"), col("size_bytes")).otherwise(0)).alias(
                "usable_bytes"
            ),
            count_if(is_error & (col("worked_at") > col("fetched_at"))).alias(
                "recovered"
            ),
        )
    )


def find_duplicate_downloads(payloads: DataFrame) -> DataFrame:
    """Group URLs whose latest downloads are usable and have the same SHA-256 digest."""
    digests = (
        classify_payloads(payloads)
        .withColumn("digest", checksum("content"))
        .drop("content")
    )
    latest_downloads = materialize(
        get_latest_payloads(digests)
        .filter(col("usable") & (col("size_bytes") > 0))
        .select("url", "digest", "size_bytes")
    )
    duplicate_groups = (
        latest_downloads.groupBy("digest")
        .agg(F.min("url").alias("canonical_url"), count("*").alias("copies"))
        .filter(col("copies") > 1)
    )
    joined = salted_lookup(latest_downloads, duplicate_groups, ["digest"])
    return joined.select("url", "canonical_url", "copies", "size_bytes").dropna()


def summarize_regional_coverage(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Summarize the outcome of the latest request to each path, by state and network.

    A response counts as an error if extraction would reject it. ``unresolved`` counts the requests
    whose path still contains a placeholder, regardless of outcome.
    """
    outcomes = parse_latest_responses(responses).select(
        "path", isnull("records").alias("failed")
    )
    return (
        requests.select("path", "uf", "rede", "unresolved")
        .distinct()
        .join(outcomes, "path", "left")
        .groupBy("uf", "rede")
        .agg(
            count("*").alias("requests"),
            count_if("unresolved").alias("unresolved"),
            count_if(isnull("failed")).alias("unanswered"),
            count_if("failed").alias("errors"),
            (count_if(~col("failed")) / count("*")).alias("coverage"),
        )
    )


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the resources that were added, removed or changed between crawls."""
    return diff_resources(read_table(spark, data_dir, "catalog_responses"))


def portal_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each portal's failures, HTML responses, recoveries and volume per day."""
    return summarize_daily_health(read_table(spark, data_dir, "file_payloads"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files published under several URLs, so that each is loaded only once."""
    return find_duplicate_downloads(read_table(spark, data_dir, "file_payloads"))


def endpoint_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report statistics API coverage by state and school network to identify missing data."""
    responses = read_table(spark, data_dir, "endpoint_responses")
    return summarize_regional_coverage(endpoint_fanout(spark, data_dir), responses)


def _with_entries(listings: DataFrame) -> DataFrame:
    """Map each id in a listing to its last entry's compared fields, treating null as empty."""

    def to_sortable_entry(resource: Column, index: Column) -> Column:
        string_fields = (
            concat_ws("", resource[f].cast("string")).alias(f) for f in _COMPARED_FIELDS
        )
        return struct(
            resource["id"].alias("id"), -index, struct(*string_fields).alias("fields")
        )

    def is_first_for_id(entry: Column, index: Column) -> Column:
        return entry["id"].isNotNull() & ~entry["id"].eqNullSafe(
            get("by_id", index - 1)["id"]
        )

    with_sorted_entries = with_computed(
        listings, by_id=sort_array(transform("resources", to_sortable_entry))
    )
    last_entries = F.filter(coalesce("by_id", array()), is_first_for_id)
    return with_sorted_entries.withColumn(
        "entries", map_from_arrays(last_entries["id"], last_entries["fields"])
    )
