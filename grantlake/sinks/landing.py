"""Write many CSV outputs, each with its own header, to the landing zone in one Spark write.

An output is a folder of part files whose names sort in record order. Each part is a complete CSV
file of moderate size, so a large source can be written and read in parallel. Splitting is
deterministic and depends only on the source. Spark's CSV writer uses the same header for all files,
so parts are written as text with a ``.txt`` extension.

On a mounted file system, tasks write and read the parts directly, and a ``_parts`` manifest table
next to the outputs lists them. Other file systems use Spark's text writer and reader.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    flatten,
    floor,
    format_string,
    lit,
    md5,
    pmod,
    sort_array,
    struct,
    substring,
    substring_index,
    transform,
    when,
    xxhash64,
)

from grantlake.functions import csv
from grantlake.functions.text import slugify
from grantlake.operators.records import cells
from grantlake.session import get_shuffle_partitions
from grantlake.sinks import mounted_files
from grantlake.storage import Folder

PART_BYTES = 32 * 1024 * 1024

# Columns that `write_outputs` requires for each chunk, in addition to the partition columns.
PIECE_COLUMNS = ("header", "parts", "part", "position", "lines")

_MANIFEST_NAME = "_parts"


def render_csv_lines(records: Column, header: Column) -> Column:
    """Render an array of records as CSV lines, with fields in ``header`` order."""
    return transform(records, lambda record: csv.to_csv_line(cells(record, header)))


def part_count(source_bytes: Column, part_bytes: int = PART_BYTES) -> Column:
    """Return the number of part files to split a source into."""
    return floor(source_bytes / part_bytes) + 1


def safe_folder_name(name: Column) -> Column:
    """Return a safe name as is, or else a truncated slug with a hash suffix to avoid collisions."""
    hashed_name = concat_ws("~", substring(slugify(name), 1, 60), md5(name))
    return when(name.rlike(r"\A[a-z0-9_-]{1,120}\z"), name).otherwise(hashed_name)


def output_path(partition_cols: Sequence[str], suffix: str = "") -> Column:
    """Return the path where `write_outputs` writes a row's output, relative to its location."""
    return _path(_build_folder_names(partition_cols, suffix))


def write_outputs(
    chunks: DataFrame, location: str, partition_cols: Sequence[str], suffix: str = ""
) -> None:
    """Write outputs partitioned by ``partition_cols``, adding ``suffix`` to each leaf folder."""
    parts = assemble_parts(
        chunks.withColumns(_build_folder_names(partition_cols, suffix)), partition_cols
    )
    target = Folder(chunks.sparkSession, location)
    if target.exists():
        raise FileExistsError(f"{location} exists already")
    if root := target.mounted_path():
        partition_path = _path({key: col(key) for key in partition_cols})
        files = parts.select(
            format_string("%s/part-%08d.txt", partition_path, "part").alias("path"),
            concat("content", lit("\n")).alias("content"),
        )
        mounted_files.write_files(files, root).write.parquet(
            f"{location}/{_MANIFEST_NAME}"
        )
    else:
        writer = parts.drop("part").write.partitionBy(*partition_cols)
        writer.option("maxRecordsPerFile", 1).text(location)


def assemble_parts(chunks: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Build the ``content`` of each ``part``, partitioned and sorted for writing.

    Each chunk has rendered ``lines``, their ``position`` within a ``part``, and its output's
    ``header`` and number of ``parts``. The lines are shuffled only once.
    """
    num_partitions = get_shuffle_partitions(chunks.sparkSession)
    # Spark names files by partition id, so assign an output's parts to ascending partitions.
    hash_offset = pmod(xxhash64(*partition_cols), lit(num_partitions))
    partition_id = floor(
        (col("part") * num_partitions + hash_offset) / col("parts")
    ).cast("int")
    lines = flatten(sort_array(collect_list(struct("position", "lines")))["lines"])
    content = concat_ws("\n", csv.to_csv_line(col("header")), "lines").alias("content")
    return (
        chunks.withColumn("task", partition_id)
        .repartitionById(num_partitions, "task")
        .groupBy("task", *partition_cols, "part", "header")
        .agg(lines.alias("lines"))
        .sortWithinPartitions(*partition_cols, "part")
        .select(*partition_cols, "part", content)
    )


def read_parts(
    spark: SparkSession, location: str, levels: int = 1, under: str = ""
) -> DataFrame:
    """Read any part files at ``location``, optionally restricted to the subfolder ``under``.

    Each row has ``content``, ``file_id``, ``part`` (the file name) and ``output`` (the last
    ``levels`` folders of the path, matching `output_path`). Use `join_parts` to join the result.
    """
    folder = Folder(spark, location)
    if not folder.exists(under):
        files = spark.range(0).select(lit("").alias("path"), lit("").alias("content"))
    elif (root := folder.mounted_path()) and folder.exists(_MANIFEST_NAME):
        manifest = spark.read.schema(mounted_files.PATHS_SCHEMA).parquet(
            f"{location}/{_MANIFEST_NAME}"
        )
        selected_paths = (
            manifest.filter(col("path").startswith(f"{under}/")) if under else manifest
        )
        files = mounted_files.read_files(selected_paths, root)
    else:
        files = spark.read.text(
            f"{location}/{under}", wholetext=True, recursiveFileLookup=True
        )
        files = files.select("_metadata.file_path", "value").toDF("path", "content")
    return files.select(
        substring_index(substring_index("path", "/", -levels - 1), "/", levels).alias(
            "output"
        ),
        substring_index("path", "/", -1).alias("part"),
        xxhash64("path").alias("file_id"),
        "content",
    )


def join_parts(
    parts: DataFrame, metadata: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Sort-merge join `read_parts` output to ``metadata``, so file contents are never broadcast."""
    return parts.join(metadata.hint("merge"), list(join_keys))


def _path(folder_names: Mapping[str, Column]) -> Column:
    return concat_ws(
        "/", *(concat(lit(f"{key}="), name) for key, name in folder_names.items())
    )


def _build_folder_names(
    partition_cols: Sequence[str], suffix: str
) -> dict[str, Column]:
    names = {key: safe_folder_name(col(key)) for key in partition_cols}
    return names | {partition_cols[-1]: concat(names[partition_cols[-1]], lit(suffix))}
