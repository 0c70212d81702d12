"""Reference implementation of portal extraction that processes datasets and pages sequentially."""

import re

from grantlake.crosscheck import build_duckdb_sql
from grantlake.sources.tables import PORTAL_TABLES
from tests.support import plain_files as files
from tests.support.tables import read_rows, run_sql


def parse_successful_result(response):
    document = files.parse_json(response["body"])
    if (
        response["status"] is None
        or response["status"] >= 400
        or not isinstance(document, dict)
    ):
        return None
    result = document.get("result")
    return (
        result if document.get("success") is True and isinstance(result, dict) else None
    )


def read_pages(responses):
    """Return all records of one resource, or None if pagination is incomplete."""
    pages = files.get_latest_by_key(
        responses, "page_offset", "fetched_at", "response_id"
    )
    records, totals = [], []
    while (
        len(records) in pages
        and (result := parse_successful_result(pages[len(records)])) is not None
    ):
        reported_total = result.get("total")
        if isinstance(reported_total, bytes) and re.fullmatch(
            rb"-?\d+", reported_total
        ):
            totals.append(int(reported_total))
        page_records = [
            record if isinstance(record, dict) else {}
            for record in result.get("records") or []
        ]
        records += [
            {key: files.render_json_cell(value) for key, value in record.items()}
            for record in page_records
        ]
        if not page_records or (totals and len(records) >= totals[0]):
            return records
    return None


def read_paged_records(data_dir):
    pages_by_resource = files.group_rows(
        read_rows(data_dir, "datastore_pages"), "resource_id"
    )
    return {
        resource_id: read_pages(responses)
        for resource_id, responses in pages_by_resource.items()
    }


def expected_extraction(data_dir):
    """Return the outcome rows and the written tables as (header, rows), keyed by dataset and slug."""
    return extract_from_responses(
        *(read_rows(data_dir, name) for name in PORTAL_TABLES)
    )


def extract_from_responses(catalogs, pages, downloads):
    pages_by_resource = files.group_rows(pages, "resource_id")
    payloads_by_url = files.get_latest_by_key(
        downloads, "url", "fetched_at", "payload_id"
    )
    outcomes, tables, last_writers = [], {}, {}
    for dataset, response in files.get_latest_by_key(
        catalogs, "dataset_id", "fetched_at", "response_id"
    ).items():
        resources = (parse_successful_result(response) or {}).get("resources")
        outcome = None
        for position, resource in enumerate(
            resources if isinstance(resources, list) else [], 1
        ):
            slug = _slugify(_text(resource, "name") or _text(resource, "id"))
            if outcome in ("failed", "aborted"):
                outcome, table = "aborted", None
            else:
                outcome, table = _read_resource(
                    resource, slug, pages_by_resource, payloads_by_url
                )
            outcomes.append((dataset, position, slug, outcome, table and len(table[1])))
            if table:
                tables[dataset, slug], last_writers[dataset, slug] = table, position
    return [
        (*row, last_writers.get((row[0], row[2])) == row[1]) for row in outcomes
    ], tables


def expected_endpoint_requests(data_dir):
    requests = run_sql(build_duckdb_sql("endpoint_fanout"), data_dir).to_pylist()
    return [request for request in requests if request["name"]]


def expected_endpoint_bodies(data_dir):
    """Return the latest response body for each (name, path) whose latest response succeeded."""
    responses = read_rows(data_dir, "endpoint_responses")
    latest_by_path = files.get_latest_by_key(
        responses, "path", "fetched_at", "response_id"
    )
    successful_bodies = {
        path: row["body"]
        for path, row in latest_by_path.items()
        if (row["status"] or 400) < 400
    }
    request_keys = {
        (request["name"], request["path"])
        for request in expected_endpoint_requests(data_dir)
    }
    return {
        (name, path): successful_bodies[path]
        for name, path in request_keys
        if path in successful_bodies
    }


def _read_resource(resource, slug, pages_by_resource, payloads_by_url):
    if "datapackage" in slug:
        return "ignored", None
    if _text(resource, "id") and resource.get("datastore_active") is True:
        records = read_pages(pages_by_resource[resource["id"]])
        if records is None:
            return "failed", None
        if records:
            return "datastore", files.records_to_table(records)
    if not _text(resource, "url"):
        return "skipped", None
    table = files.parse_download(payloads_by_url.get(resource["url"]))
    return ("file" if table else "failed"), table


def _text(resource, field):
    value = resource.get(field) if isinstance(resource, dict) else None
    return value if isinstance(value, str) else ""


def _slugify(name):
    return "-".join(re.findall("[a-z0-9_]+", name.lower())) or "recurso"
