"""Schema drift, row-level diffs and near-duplicate detection for landed files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    col,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    nullifzero,
    posexplode,
    size,
    sort_array,
    transform,
    when,
)

from grantlake.functions.text import fingerprint
from grantlake.models import bronze
from grantlake.operators.joins import salted_lookup_all
from grantlake.operators.ordered import scan_in_order, sum_before
from grantlake.operators.ranks import expand_numbered
from grantlake.operators.rows import with_computed
from grantlake.operators.similarity import find_similar_sets
from grantlake.session import materialize, stash
from grantlake.sources import landed
from grantlake.sources.tables import read_table


def diff_headers(files: DataFrame) -> DataFrame:
    """List the columns that each file ``added``, ``removed`` or ``moved``, with their positions."""

    def get_position(header_col: str) -> Column:
        return nullifzero(array_position(header_col, col("column_name"))).cast("int")

    old_position = col("old_no")
    new_position = col("new_no")
    change_type = (
        when(old_position.isNull(), "added")
        .when(new_position.isNull(), "removed")
        .otherwise("moved")
    )
    return (
        _pair_with_previous(files, landed.with_header(files), "header")
        .withColumn("column_name", explode(array_union("old_header", "new_header")))
        .withColumns(
            {"old_no": get_position("old_header"), "new_no": get_position("new_header")}
        )
        .filter(~old_position.eqNullSafe(new_position))
        .select(
            "file_id",
            "slug",
            "column_name",
            change_type.alias("change_type"),
            old_position,
            new_position,
        )
    )


def diff_types(files: DataFrame) -> DataFrame:
    """List columns whose inferred type differs from the previous file, ignoring empty columns."""

    def get_data_type(schema_col: str) -> Column:
        position = array_position(f"{schema_col}.name", col("column_name")).cast("int")
        return get(f"{schema_col}.data_type", position - 1)

    profiles = bronze.merge_chunk_profiles(bronze.profile_chunks(files), "file_id")
    schemas = profiles.withColumn("columns", bronze.infer_columns(if_empty=None))
    shared_columns = array_intersect("old_columns.name", "new_columns.name")
    return (
        _pair_with_previous(files, schemas, "columns")
        .withColumn("column_name", explode(shared_columns))
        .withColumns(
            {
                "old_type": get_data_type("old_columns"),
                "new_type": get_data_type("new_columns"),
            }
        )
        .filter(col("old_type") != col("new_type"))
        .select("file_id", "slug", "column_name", "old_type", "new_type")
    )


def diff_rows(files: DataFrame) -> DataFrame:
    """Count unchanged, added and removed rows per file, comparing the columns in both versions."""
    pair_columns = ["file_id", "slug", "previous_file_id"]
    pairs = materialize(
        _pair_with_previous(files, landed.with_header(files), "header").select(
            *pair_columns, array_intersect("old_header", "new_header").alias("shared")
        )
    )
    versions = posexplode(array("previous_file_id", "file_id")).alias("side", "version")
    contents = files.select(col("file_id").alias("version"), "content")
    version_contents = pairs.select("file_id", "shared", versions).join(
        contents, "version"
    )
    shared_positions = landed.find_header_positions(col("header"), col("shared"))
    counts = (
        landed.project_rows(
            landed.with_header(version_contents), shared_positions, "file_id", "side"
        )
        .groupBy("file_id", fingerprint("cells"))
        .agg(count_if(col("side") == 0).alias("old"), F.sum("side").alias("new"))
        .groupBy("file_id")
        .agg(
            F.sum("old").alias("old"),
            F.sum("new").alias("new"),
            F.sum(least("old", "new")).alias("matched"),
        )
    )
    unchanged = when(size("shared") > 0, col("matched")).otherwise(0)
    return (
        pairs.join(counts, "file_id", "left")
        .fillna(0, ["old", "new", "matched"])
        .select(
            *pair_columns,
            size("shared").alias("shared_columns"),
            unchanged.alias("unchanged"),
            (col("new") - unchanged).alias("added"),
            (col("old") - unchanged).alias("removed"),
        )
    )


def find_near_duplicates(files: DataFrame, threshold: float = 0.6) -> DataFrame:
    """Find every pair of slugs whose latest files share at least ``threshold`` of their records.

    Identical record sets are deduplicated before the similarity join, so exact copies add no
    comparisons. They are expanded back into slug pairs only in the final step.
    """
    record_hashes = transform(
        landed.all_records(), lambda record: fingerprint(landed.fields(record))
    )
    record_sets = stash(
        with_computed(
            landed.get_latest_files(files),
            members=sort_array(array_distinct(record_hashes)),
        )
        .filter(size("members") > 0)
        .select("slug", fingerprint("members").alias("set_id"), "members")
    )
    slug_offsets = scan_in_order(
        record_sets.drop("members"), ["set_id"], ["slug"], before=sum_before(lit(1))
    )
    copies = materialize(
        slug_offsets.select("set_id", (col("before") + 1).alias("copy"), "slug")
    )
    canonical_slugs = copies.filter(col("copy") == 1).select("slug")
    similar_pairs = find_similar_sets(
        stash(record_sets.join(canonical_slugs, "slug", "left_semi")), threshold
    )
    return _expand_slug_pairs(similar_pairs, copies)


def landed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns that were added, removed or moved between successive files of a resource."""
    return diff_headers(read_table(spark, data_dir, "landed_files"))


def landed_type_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect column type changes between files, which a full refresh would propagate downstream."""
    return diff_types(read_table(spark, data_dir, "landed_files", spread=True))


def landed_version_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed in each landed file relative to its previous version."""
    return diff_rows(read_table(spark, data_dir, "landed_files"))


def similar_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find resources that republish mostly the same rows under another name."""
    return find_near_duplicates(read_table(spark, data_dir, "landed_files"))


def _pair_with_previous(files: DataFrame, parsed: DataFrame, column: str) -> DataFrame:
    """Join each file to the previous and current versions' values of ``column`` in ``parsed``."""
    values = materialize(parsed.select("file_id", column))
    return (
        landed.pair_with_previous_file(files)
        .join(values.toDF("previous_file_id", f"old_{column}"), "previous_file_id")
        .join(values.toDF("file_id", f"new_{column}"), "file_id")
    )


def _expand_slug_pairs(similar_pairs: DataFrame, copies: DataFrame) -> DataFrame:
    """Expand set pairs into slug pairs, joining on copy number to avoid skew from large groups."""
    copy_counts = copies.groupBy("set_id").count()
    identical_pairs = copy_counts.filter(col("count") > 1).select(
        "set_id", "set_id", lit(1.0)
    )
    pairs_with_counts = salted_lookup_all(
        materialize(similar_pairs.union(identical_pairs)),
        [
            (copy_counts.toDF(f"set_{side}", f"size_{side}"), [f"set_{side}"])
            for side in "ab"
        ],
    )
    expanded_a = expand_numbered(pairs_with_counts, lit(0), col("size_a"), "copy_a")
    offset_b = when(col("set_a") == col("set_b"), col("copy_a")).otherwise(0)
    copy_pairs = expand_numbered(
        expanded_a, offset_b, col("size_b") - offset_b, "copy_b"
    )
    join_keys = {side: [f"set_{side}", f"copy_{side}"] for side in "ab"}
    slug_pairs = salted_lookup_all(
        materialize(copy_pairs),
        [(copies.toDF(*key, side), key) for side, key in join_keys.items()],
    )
    return slug_pairs.select(
        least("a", "b").alias("slug_a"),
        greatest("a", "b").alias("slug_b"),
        "similarity",
    )
