"""Parse and validate the ``{"success": ..., "result": ...}`` envelope of portal API responses."""

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, when
from pyspark.sql.pandas.types import from_arrow_type

from grantlake.functions.http import is_error
from grantlake.functions.json_text import parse
from grantlake.operators.rows import with_computed
from grantlake.sources.tables import read_table

ACCEPTED = "accepted"


def parse_envelopes(
    responses: DataFrame,
    parse_result: Callable[[dict], object] = len,
    result_type: pa.DataType = pa.int32(),
) -> DataFrame:
    """Replace each response's ``body`` with a ``verdict`` and, if accepted, its ``result``.

    The verdict is ``http_error``, ``bad_json``, ``not_success``, ``no_result`` or ``accepted``,
    whichever applies first. ``bad_json`` means the body does not parse as a JSON object.
    ``parse_result`` extracts the value to keep from a result, which must match ``result_type``.
    """
    envelope_type = pa.struct({"verdict": pa.string(), "result": result_type})

    def parse_body(body: pa.StringScalar) -> tuple[str, object]:
        match parse(body.as_py()):
            case {"success": True, "result": dict(result)}:
                return ACCEPTED, parse_result(result)
            case {"success": True}:
                return "no_result", None
            case dict():
                return "not_success", None
        return "bad_json", None

    def parse_batch(bodies: pa.Array) -> pa.Array:
        return pa.array(map(parse_body, bodies), envelope_type)

    is_http_error = is_error(col("status"))
    envelope = arrow_udf(parse_batch, from_arrow_type(envelope_type))(
        when(~is_http_error, col("body"))
    )
    verdict = when(is_http_error, "http_error").otherwise(col("envelope.verdict"))
    return (
        with_computed(responses, envelope=envelope)
        .withColumns({"verdict": verdict, "result": col("envelope.result")})
        .drop("body", "envelope")
    )


def classify_responses(catalog_responses: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the verdict of every catalog and page response, deduplicating pages logged twice."""

    def classify(responses: DataFrame, source: str, subject_id_col: str) -> DataFrame:
        return parse_envelopes(responses).select(
            lit(source).alias("source"),
            "response_id",
            col(subject_id_col).alias("subject_id"),
            "verdict",
        )

    return classify(catalog_responses, "catalog", "dataset_id").union(
        classify(pages, "page", "resource_id").distinct()
    )


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each recorded API response is valid and, if not, why it was rejected."""
    return classify_responses(
        read_table(spark, data_dir, "catalog_responses"),
        read_table(spark, data_dir, "datastore_pages"),
    )
