"""Read landed files: the comma-separated CSV output of extractions, versioned per slug."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from grantlake.functions import charsets, csv
from grantlake.operators.ordered import lag_value, scan_in_order
from grantlake.operators.rows import latest_per_key, with_computed
from grantlake.session import get_shuffle_partitions

FILE_ORDER = ("written_at", "file_id")

_RECORDS_PER_CHUNK = 2000


def read_landed_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of ``<slug>.csv`` files into the schema of the ``landed_files`` table."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.csv", recursiveFileLookup=True
    )
    return files.select(
        xxhash64("path", "modificationTime").alias("file_id"),
        regexp_extract("path", r"([^/]*)\.csv\z", 1).alias("slug"),
        col("modificationTime").cast("timestamp_ntz").alias("written_at"),
        charsets.decode(col("content"), lit("utf-8")).alias("content"),
    )


def get_latest_files(files: DataFrame) -> DataFrame:
    """Return the latest file for each slug."""
    return latest_per_key(files, ["slug"], *FILE_ORDER)


def pair_with_previous_file(files: DataFrame) -> DataFrame:
    """Pair each file with the ``previous_file_id`` it replaced, omitting each slug's first file."""
    ordered_files = scan_in_order(
        files.select("slug", *FILE_ORDER),
        ["slug"],
        FILE_ORDER,
        previous_file_id=lag_value(col("file_id")),
    )
    return ordered_files.select("file_id", "slug", "previous_file_id").dropna()


def with_header(files: DataFrame) -> DataFrame:
    """Add each file's ``header``, which is empty for an empty file."""
    return with_computed(files, header=csv.parse_header(col("content"), lit(",")))


def all_records() -> Column:
    """Return a file's raw data records."""
    return csv.extract_data_records(col("content"), lit(","))


def valid_records() -> Column:
    """Return a file's data records, excluding those with more fields than its ``header``."""
    return csv.extract_records_within_width(col("content"), lit(","), size("header"))


def fields(record: Column) -> Column:
    """Split a landed file's record into fields."""
    return csv.fields(record, lit(","))


def chunk_offsets(row_count: Column) -> Column:
    """Return the starting record offset of each chunk. An empty file still has one chunk."""
    last_index = greatest(row_count.cast("int") - 1, lit(0))
    return sequence(lit(0), last_index, lit(_RECORDS_PER_CHUNK))


def split_into_chunks(files: DataFrame) -> DataFrame:
    """Replace each file's content with its ``header`` and repartitioned chunks of ``rows``.

    A single task splits a file into records. Field parsing and all later work run in parallel.
    """

    def build_chunk(offset: Column) -> Column:
        records = F.slice("records", offset + 1, _RECORDS_PER_CHUNK)
        return struct(offset.alias("chunk_start"), records.alias("rows"))

    chunks = transform(chunk_offsets(size("records")), build_chunk)
    return (
        with_computed(with_header(files), records=valid_records())
        .select(*files.drop("content").columns, "header", inline(chunks))
        .repartition(
            get_shuffle_partitions(files.sparkSession), "file_id", "chunk_start"
        )
        .withColumn("rows", transform("rows", fields))
    )


def with_row_offsets(parts: DataFrame, table_col: str) -> DataFrame:
    """Add ``rows_before`` to each ``part``: the total ``row_count`` of its table's earlier parts."""
    # Each part represents tens of megabytes, so the window is small even for the largest table.
    running_total = F.sum("row_count").over(
        Window.partitionBy(table_col).orderBy("part")
    )
    return parts.withColumn("rows_before", running_total - col("row_count"))


def find_header_positions(header: Column, names: Column) -> Column:
    """Return the zero-based index of each name's first occurrence in a header, or -1 if absent."""
    return transform(names, lambda name: (array_position(header, name) - 1).cast("int"))


def project_rows(
    files: DataFrame, positions: Column, *passthrough_cols: str
) -> DataFrame:
    """Return each valid record's ``row_no`` and its ``cells`` at the given ``positions``.

    ``files`` must have a ``header`` column. Missing cells are filled with empty strings.
    """
    records = with_computed(files, picks=positions).select(
        *passthrough_cols, "picks", posexplode(valid_records()).alias("index", "record")
    )
    cells = transform("picks", lambda pos: coalesce(get("fields", pos), lit("")))
    return with_computed(records, fields=fields(col("record"))).select(
        *passthrough_cols, (col("index") + 1).alias("row_no"), cells.alias("cells")
    )
