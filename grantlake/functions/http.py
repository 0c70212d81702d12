"""Column expressions for classifying HTTP responses by status, content type and URL."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_extract, when

SUPPORTED_FORMATS = ("json", "csv")


def is_error(status: Column) -> Column:
    """Return whether a request failed. A null status indicates a timeout."""
    return status.isNull() | (status >= 400)


def detect_file_format(status: Column, content_type: Column, url: Column) -> Column:
    """Classify a download as ``error``, ``html``, ``json`` or ``csv`` without reading its body.

    Portals return an HTML page with status 200 for dead links, so HTML is never treated as data.
    """
    return (
        when(is_error(status), "error")
        .when(content_type.rlike("(?i)text/html"), "html")
        .when(content_type.rlike("(?i)json") | url.endswith(".json"), "json")
        .otherwise("csv")
    )


def is_web_url(url: Column) -> Column:
    """Return whether the value is an HTTP or HTTPS URL rather than a local path."""
    return url.rlike(r"(?i)\Ahttps?://")


def host(url: Column) -> Column:
    """Extract the lowercase host from a URL. Unlike ``parse_url``, this accepts malformed URLs."""
    return lower(regexp_extract(url, "://([^/:?#]*)", 1))
