"""Tabular conversion of JSON record batches whose schema varies between batches."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    col,
    collect_list,
    count,
    flatten,
    isnotnull,
    map_keys,
    map_values,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)


def collect_column_names(records: Column) -> Column:
    """Return the distinct keys of an array of records, in order of first appearance."""
    keys = transform(array_compact(records), lambda record: map_keys(record))
    return array_distinct(flatten(keys))


def cells(record: Column, header: Column) -> Column:
    """Return a record's values in header order, with null for missing keys."""
    aligned_values = transform(header, lambda name: try_element_at(record, name))
    return when(map_keys(record) == header, map_values(record)).otherwise(
        aligned_values
    )


def layouts(batches: DataFrame) -> DataFrame:
    """Compute the ``header``, ``source_rows`` and estimated ``source_bytes`` of each ``source``.

    ``batches`` needs only the columns ``source``, ``position`` (within the source), ``names`` (the
    record keys), ``row_count`` and ``bytes``. The header lists names in order of first appearance.
    """
    # Most batches of a source share a schema, so group first to explode each schema only once.
    schemas = batches.groupBy("source", "names").agg(
        F.min("position").alias("position"),
        F.sum("row_count").alias("row_count"),
        F.sum("bytes").alias("bytes"),
    )
    # Attribute row and byte counts to the first name only, so a single pass doesn't double count.
    is_first_name = zeroifnull("index") == 0
    header_entry = when(isnotnull("name"), struct("first_seen", "name"))
    return (
        schemas.select("*", posexplode_outer("names").alias("index", "name"))
        .groupBy("source", "name")
        .agg(
            F.min(struct("position", "index")).alias("first_seen"),
            F.sum(when(is_first_name, col("row_count"))).alias("rows"),
            F.sum(when(is_first_name, col("bytes"))).alias("bytes"),
        )
        .groupBy("source")
        .agg(
            sort_array(collect_list(header_entry))["name"].alias("header"),
            F.sum("rows").alias("source_rows"),
            (F.sum("bytes") + F.sum("rows") * count("name")).alias("source_bytes"),
        )
    )
