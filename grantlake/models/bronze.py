"""Bronze layer: missing-value handling for landed text, and schema inference for landed files.

A lake has too many slugs to create a table for each. Instead, all rows are stored in one table as
arrays of typed cells, and all schemas in another. `build_typed_column_exprs` projects a single slug
to regular columns.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    array_except,
    array_position,
    array_repeat,
    arrays_zip,
    bit_and,
    bit_get,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    find_in_set,
    get,
    greatest,
    isnotnull,
    lit,
    posexplode,
    posexplode_outer,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from grantlake.functions import casts
from grantlake.functions.text import is_missing, missing_to_null
from grantlake.operators.joins import salted_lookup
from grantlake.operators.ordered import max_before, scan_in_order
from grantlake.operators.rows import with_computed
from grantlake.sources import landed
from grantlake.sources.tables import AWARD_COLUMNS

# In precedence order: a column gets the first type that parses all its values, otherwise "text".
_PARSERS = {
    "integer": casts.to_integer,
    "number": casts.to_number,
    "date": casts.to_day,
    "timestamp": casts.to_moment,
    "boolean": casts.to_flag,
}
DATA_TYPES = (*_PARSERS, "text")

_STORAGE_TYPES = dict(
    zip(_PARSERS, ("bigint", "double", "date", "timestamp_ntz", "boolean"))
)

_TYPE_BITS = {name: 1 << index for index, name in enumerate(DATA_TYPES)}
_ALL_TYPES_MASK = sum(_TYPE_BITS.values())


def nullify_missing_cells(df: DataFrame) -> DataFrame:
    """Replace missing cells with null. Other values stay strings, preserving ids like ``007``."""
    return df.withColumns(
        {name: missing_to_null(col(f"`{name}`")) for name in df.columns}
    )


def read_award_rows(files_df: DataFrame) -> DataFrame:
    """Read the award columns by name from the landed files that contain all of them."""
    names = lit(list(AWARD_COLUMNS))
    award_files_df = landed.with_header(files_df).filter(
        size(array_except(names, "header")) == 0
    )
    rows_df = landed.project_rows(
        award_files_df, landed.find_header_positions(col("header"), names)
    )
    return rows_df.select(
        *(col("cells")[i].alias(name) for i, name in enumerate(AWARD_COLUMNS))
    )


def profile_chunks(files_df: DataFrame) -> DataFrame:
    """Split landed files with `split_into_chunks` and add each chunk's ``row_count`` and ``fits``.

    ``fits`` holds one bitmask per column, marking the types valid for all its cells in the chunk.
    """

    def narrow_masks(masks: Column, row: Column) -> Column:
        return zip_with(masks, row, _narrow_type_mask)

    type_masks = aggregate(
        "rows", array_repeat(lit(_ALL_TYPES_MASK), size("header")), narrow_masks
    )
    profile_columns = {"fits": type_masks, "row_count": size("rows").cast("bigint")}
    return landed.split_into_chunks(files_df).withColumns(profile_columns)


def merge_chunk_profiles(chunks_df: DataFrame, *keys: str) -> DataFrame:
    """Aggregate `profile_chunks` output into one ``header``, ``fits`` and ``row_count`` per key."""
    exploded_columns = posexplode_outer(arrays_zip("header", "fits")).alias(
        "index", "column"
    )
    column_profile = when(isnotnull("index"), struct("index", "header", "fits"))
    return (
        chunks_df.select(*keys, "row_count", exploded_columns)
        .groupBy(*keys, "index", "column.header")
        .agg(bit_and("column.fits").alias("fits"), F.sum("row_count").alias("rows"))
        .groupBy(*keys)
        .agg(
            sort_array(collect_list(column_profile)).alias("all"),
            F.max("rows").alias("row_count"),
        )
        .select(*keys, "all.header", "all.fits", "row_count")
    )


def infer_columns(if_empty: str | None = DATA_TYPES[0]) -> Column:
    """Infer a profiled file's schema as an array of ``name`` and ``data_type`` structs.

    A column with no values is compatible with every type, so it defaults to ``if_empty``.
    """

    def infer_column(name: Column, mask: Column) -> Column:
        first_match = coalesce(
            *(when(_mask_allows_type(mask, lit(dtype)), dtype) for dtype in DATA_TYPES)
        )
        data_type = when(mask == _ALL_TYPES_MASK, lit(if_empty)).otherwise(first_match)
        return struct(name.alias("name"), data_type.alias("data_type"))

    return zip_with("header", "fits", infer_column)


def convert_rows(chunks_df: DataFrame, loads_df: DataFrame) -> DataFrame:
    """Cast the profiled chunks of each ``file_id`` in ``loads_df`` to its table's ``columns``.

    Row numbers continue from ``rows_before``. Columns are matched by position for the file that
    created the table, and by name for any other file. Each cell is a struct with one field per
    type. Numbers also keep their original text, because a double can lose precision. The chunks'
    ``fits`` masks must allow the target column types.
    """
    chunks_to_load_df = loads_df.select(
        "file_id",
        explode(landed.chunk_offsets(col("row_count"))).alias("chunk_start"),
        "created_by",
        "columns",
        "rows_before",
    )
    names = col("columns.name")
    identity_positions = transform(names, lambda _, index: index)
    positions = when(col("file_id") == col("created_by"), identity_positions).otherwise(
        _match_column_positions(col("header"), names)
    )
    # Sort by slug so that single-table reads can skip other slugs using Parquet statistics.
    joined_df = chunks_df.join(
        chunks_to_load_df, ["file_id", "chunk_start"]
    ).sortWithinPartitions("slug")
    rows_df = with_computed(
        joined_df, picks=positions, types=col("columns.data_type")
    ).select("*", posexplode("rows").alias("index", "row"))
    values = transform("picks", lambda position: get("row", position))
    cells = zip_with(values, "types", _cast_cell)
    row_no = col("rows_before").cast("bigint") + col("chunk_start") + col("index") + 1
    return rows_df.select("slug", row_no.alias("row_no"), cells.alias("cells"))


def validate_reloads(profiles_df: DataFrame, schemas_df: DataFrame) -> DataFrame:
    """Validate stored `merge_chunk_profiles` output against fixed table schemas, in write order.

    A file rejected with ``unknown_column`` or ``bad_value`` leaves its table unchanged.
    ``table_rows`` is the table's row count after the file is processed.
    """
    names = col("columns.name")
    type_mismatches = zip_with(
        _match_column_positions(col("header"), names),
        "columns.data_type",
        lambda position, data_type: (position >= 0)
        & ~_mask_allows_type(get("fits", position), data_type),
    )
    outcome = (
        when(col("file_id") == col("created_by"), "created")
        .when(size(array_except("header", names)) > 0, "unknown_column")
        .when(array_contains(type_mismatches, True), "bad_value")
        .otherwise("reloaded")
    )
    tables_df = schemas_df.select(
        "slug", "created_by", "columns", col("row_count").alias("old_rows")
    )
    validated_df = salted_lookup(profiles_df, tables_df, ["slug"]).select(
        "slug", *landed.FILE_ORDER, "row_count", "old_rows", outcome.alias("outcome")
    )
    accepted_load = when(
        is_loaded(col("outcome")), struct(*landed.FILE_ORDER, "row_count")
    )
    ordered_df = scan_in_order(
        validated_df, ["slug"], landed.FILE_ORDER, earlier=max_before(accepted_load)
    )
    return ordered_df.select(
        *landed.FILE_ORDER,
        "slug",
        "outcome",
        col("row_count").alias("file_rows"),
        coalesce(accepted_load["row_count"], "earlier.row_count", "old_rows").alias(
            "table_rows"
        ),
    )


def is_loaded(outcome: Column) -> Column:
    """Return whether the outcome means the file created or replaced its table's contents."""
    return outcome.isin("created", "reloaded")


def summarize_columns(
    schemas_df: DataFrame, rows_df: DataFrame, table_keys: Sequence[str]
) -> DataFrame:
    """Return the type, row count, null count and numeric sum (if any) of each table's columns."""
    cell = col("cell")
    has_value = greatest(*(cell[dtype].isNotNull() for dtype in DATA_TYPES))
    stats_df = (
        rows_df.select(*table_keys, posexplode("cells").alias("index", "cell"))
        .groupBy(*table_keys, "index")
        .agg(
            count_if(~has_value).alias("null_count"),
            F.sum(coalesce(cell["number"], cell["integer"].cast("double"))).alias(
                "numeric_sum"
            ),
        )
    )
    columns_df = schemas_df.select(
        *table_keys, "row_count", posexplode("columns").alias("index", "column")
    )
    return columns_df.join(stats_df, [*table_keys, "index"], "left").select(
        *table_keys,
        (col("index") + 1).alias("column_no"),
        col("column.name").alias("column_name"),
        "column.data_type",
        "row_count",
        zeroifnull("null_count").alias("null_count"),
        "numeric_sum",
    )


def explode_typed_cells(rows_df: DataFrame) -> DataFrame:
    """Explode rows and their ``columns`` into one row per cell, with a value column per type."""
    exploded_cells = posexplode(arrays_zip("columns", "cells")).alias("index", "cell")
    data_type = col("cell.columns.data_type")
    values = (
        when(data_type == t, col("cell.cells")[t]).alias(f"{t}_value")
        for t in DATA_TYPES
    )
    return rows_df.select("slug", "row_no", exploded_cells).select(
        "slug",
        "row_no",
        (col("index") + 1).alias("column_no"),
        col("cell.columns.name").alias("column_name"),
        data_type,
        *values,
    )


def build_typed_column_exprs(columns: Sequence[tuple[str, str]]) -> list[str]:
    """Build SQL expressions that project stored cells to the given ``(name, data_type)`` columns.

    Empty names and case-insensitive duplicates are suffixed with their 1-based column number.
    """
    used_names, expressions = {""}, []
    for index, (name, data_type) in enumerate(columns):
        while name.lower() in used_names:
            name += f"_{index + 1}"
        used_names.add(name.lower())
        expressions.append(
            f"cells[{index}].`{data_type}` AS `{name.replace('`', '``')}`"
        )
    return expressions


def _narrow_type_mask(mask: Column, cell: Column) -> Column:
    """Narrow ``mask`` to the types valid for ``cell``, trying only the remaining candidates."""
    narrowed = when(mask == _TYPE_BITS["text"], mask)
    for dtype, parse in _PARSERS.items():
        # Every integer is also a valid number; the other parsed types are mutually exclusive.
        implied_bits = (
            _TYPE_BITS[dtype]
            | _TYPE_BITS["text"]
            | (_TYPE_BITS["number"] if dtype == "integer" else 0)
        )
        matches_type = _mask_allows_type(mask, lit(dtype)) & parse(cell).isNotNull()
        narrowed = narrowed.when(matches_type, mask.bitwiseAND(implied_bits))
    return narrowed.when(is_missing(cell), mask).otherwise(_TYPE_BITS["text"])


def _mask_allows_type(mask: Column, data_type: Column) -> Column:
    return bit_get(mask, find_in_set(data_type, lit(",".join(DATA_TYPES))) - 1) == 1


def _match_column_positions(header: Column, names: Column) -> Column:
    """Return each table column's index in a later header, or -1. Duplicate names match once."""

    def find_position(name: Column, index: Column) -> Column:
        is_first_occurrence = array_position(names, name) == index + 1
        return when(is_first_occurrence, array_position(header, name) - 1).otherwise(-1)

    return transform(names, find_position).cast("array<int>")


def _cast_cell(cell: Column, data_type: Column) -> Column:
    """Cast a cell to a typed struct, skipping the format checks already done during profiling."""

    def build_struct(*populated_types: str) -> Column:
        fields = (
            (cell if dtype in populated_types else lit(None)).try_cast(
                _STORAGE_TYPES.get(dtype, "string")
            )
            for dtype in DATA_TYPES
        )
        return struct(*(field.alias(dtype) for field, dtype in zip(fields, DATA_TYPES)))

    converted = when(is_missing(cell), build_struct())
    for dtype in _PARSERS:
        stored_types = (dtype, "text") if dtype == "number" else (dtype,)
        converted = converted.when(data_type == dtype, build_struct(*stored_types))
    return converted.otherwise(build_struct("text"))
