"""Read and write a table as a folder of UTF-8, comma-separated CSV files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from grantlake.sinks.versions import VersionedFolder

# Quotes are escaped by doubling, never with a backslash.
_CSV_OPTIONS = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}


def write_csv(df: DataFrame, path: str) -> str:
    """Replace the CSV output at ``path`` and return the folder of the new version.

    Surrounding whitespace, quotes, backslashes and line breaks are preserved. Nulls and empty
    strings are written identically.
    """
    output = VersionedFolder(df.sparkSession, path)
    draft = output.draft(
        StructType([StructField(name, StringType()) for name in df.columns])
    )
    df.write.options(**_CSV_OPTIONS).csv(
        draft.location,
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
    output.commit(draft)
    return draft.location


def read_csv(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the output of `write_csv`, or any other CSV file or folder, with all columns as strings.

    Multiline CSV files are not splittable. Pass ``multiLine="false"`` to read a single large file
    in parallel if its values contain no line breaks.
    """
    reader = spark.read.options(**{**_CSV_OPTIONS, "multiLine": "true", **options})
    output = VersionedFolder(spark, path)
    if not output.exists():
        return reader.csv(path, enforceSchema=False)
    version = output.current()
    return reader.csv(version.location, schema=version.schema, lineSep="\n")
