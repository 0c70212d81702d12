"""Test writing many outputs to the landing zone and reading them back."""

import pytest
from pyspark.sql.functions import col

from grantlake.sinks import landing, mounted_files
from tests.support.tables import assert_rows_equal, make_df

CHUNK_SCHEMA = "name string, header array<string>, parts int, part int, position int, lines array<string>"
NAMES = [f"n{number}" for number in range(40)]
CONTENTS = [(f"name={name}", f"é\n{name}\n") for name in NAMES]


def write_and_read_parts(spark, location):
    chunks_df = spark.createDataFrame(
        [(name, ["é"], 1, 0, 0, [name]) for name in NAMES], CHUNK_SCHEMA
    )
    landing.write_outputs(chunks_df, location, ["name"])
    return landing.read_parts(spark, location)


def test_read_parts_uses_manifest_instead_of_recursive_listing(spark, tmp_path):
    location = f"{tmp_path}/a 100% new folder"
    parts_df = write_and_read_parts(spark, location)
    assert_rows_equal(parts_df.select("output", "content"), CONTENTS)
    assert {path.split("/")[-2] for path in parts_df.inputFiles()} == {"_parts"}
    filtered_df = landing.read_parts(spark, location, under="name=n1")
    assert_rows_equal(filtered_df.select("output", "content"), [CONTENTS[1]])
    assert landing.read_parts(spark, location, under="name=absent").isEmpty()
    with pytest.raises(FileExistsError):
        write_and_read_parts(spark, location)


def test_outputs_round_trip_on_hadoop_only_filesystem(spark, tmp_path):
    mount_key = "fs.viewfs.mounttable.landing.link./zone"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    assert_rows_equal(
        write_and_read_parts(spark, "viewfs://landing/zone/files").select(
            "output", "content"
        ),
        CONTENTS,
    )
    local_parts_df = landing.read_parts(spark, f"{tmp_path}/files")
    assert_rows_equal(local_parts_df.select("output", "content"), CONTENTS)


def test_file_contents_are_never_broadcast(spark, tmp_path, capsys):
    parts_df = write_and_read_parts(spark, f"{tmp_path}/files")
    large_df = spark.range(10**9).select(col("id").cast("string").alias("output"))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10m")
    try:
        landing.join_parts(parts_df, large_df, ["output"]).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "Broadcast" not in capsys.readouterr().out


def test_write_files_is_idempotent(spark, tmp_path):
    rows = [(f"folder/{i}", "é" * 300_000 * i) for i in range(6)]
    files_df = make_df(spark, "path string, content string", rows)
    paths_df = mounted_files.write_files(files_df, str(tmp_path))
    assert paths_df.count() == len(rows)
    assert_rows_equal(mounted_files.read_files(paths_df, str(tmp_path)), rows)
    assert len(list((tmp_path / "folder").iterdir())) == len(rows)
