"""Crawler tests against an in-process fake portal, so no network access is needed."""

import json
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.errors import PythonException

from grantlake.cli import main
from grantlake.plans.crawl import Crawler, crawl_portal, iter_adaptive_ranges
from grantlake.plans.refresh import AWARDS_SLUG
from grantlake.sources.pages import union_pages
from grantlake.sources.tables import AWARD_COLUMNS
from grantlake.sources.web import Response, Client
from tests.support.plain_portal import read_paged_records
from tests.support.tables import assert_rows_equal, make_df, read_rows

API_URL = "https://portal.example/api"
RESOURCE_SIZES = {"counted": 53, "uncounted": 20, "empty": 0}


def make_fake_portal(outage):
    """Return a client serving up to seven records per page. ``outage`` fails one page and the file."""
    sizes = dict(RESOURCE_SIZES)
    resources = [{"id": name, "datastore_active": True} for name in sizes]
    resources += [
        {"url": "https://portal.example/a.csv"},
        {"name": "datapackage", "url": "x"},
    ]

    def fake_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        assert timeout == (120 if query else 300)
        if outage and (not query or query.get("offset") == "28"):
            return Response(503)
        if not query:
            return Response(200, "text/csv", b"a\n1\n")
        result = {"resources": resources}
        if name := query.get("resource_id"):
            numbers = range(sizes[name])[int(query["offset"]) :][
                : min(7, int(query["limit"]))
            ]
            total = None if name == "uncounted" else sizes[name]
            result = {"records": [{"n": number} for number in numbers], "total": total}
        return Response(
            200, None, json.dumps({"success": True, "result": result}).encode()
        )

    return Client(fake_get, connections=3, first_pause_seconds=0)


def test_resumed_crawl_fetches_only_missing_data(spark, tmp_path):
    crawl_dir = str(tmp_path)
    failing_crawler = Crawler(
        spark,
        crawl_dir,
        make_fake_portal(outage=True),
        pages_per_task=2,
        tasks_per_save=1,
    )
    catalogs_df = failing_crawler.crawl_catalogs(
        make_df(spark, "dataset_id string", [("a b&c",)]), API_URL
    )
    unaffected_rows = [
        ("pages", "uncounted", "complete", 20, None),
        ("pages", "empty", "complete", 0, None),
    ]
    file_key = ("file", "https://portal.example/a.csv")

    assert_rows_equal(
        failing_crawler.crawl_resources(catalogs_df, API_URL),
        [
            *unaffected_rows,
            ("pages", "counted", "failed", 28, None),
            (*file_key, "failed", None, 0),
        ],
    )
    assert_rows_equal(
        Crawler(spark, crawl_dir, make_fake_portal(outage=False)).crawl_resources(
            catalogs_df, API_URL
        ),
        [
            *unaffected_rows,
            ("pages", "counted", "complete", 53, None),
            (*file_key, "complete", None, 4),
        ],
    )

    assert read_paged_records(crawl_dir) == {
        name: [{"n": str(number)} for number in range(size)]
        for name, size in RESOURCE_SIZES.items()
    }
    log_rows = read_rows(crawl_dir, "datastore_pages")
    assert len({row["response_id"] for row in log_rows}) == len(log_rows)
    fetched_pages = [
        (row["resource_id"], row["page_offset"])
        for row in log_rows
        if row["status"] == 200
    ]
    assert len(set(fetched_pages)) == len(fetched_pages)


def test_interrupted_crawl_repeats_few_downloads_with_default_settings(spark, tmp_path):
    request_log_path = tmp_path / "requests"

    def fake_get(url, timeout):
        with request_log_path.open("ab") as log:
            log.write(b".")
            log.flush()
            if log.tell() == 190:
                raise RuntimeError("made-up stop")
        return Response(200, "text/csv", b"a")

    crawler = Crawler(spark, str(tmp_path), Client(fake_get))
    resources_df = make_df(
        spark, "url string, encoding string", [(f"u{n}", None) for n in range(200)]
    )
    with pytest.raises(PythonException, match="made-up stop"):
        crawler.crawl_files(resources_df)
    assert crawler.crawl_files(resources_df).filter("usable").count() == 200
    assert request_log_path.stat().st_size <= 200 + 64


def test_long_crawl_writes_few_checkpoints(spark, tmp_path):
    urls = [f"u{n}" for n in range(3000)]
    client = Client(lambda url, timeout: Response(200, "text/csv", url.encode()))
    resources_df = make_df(
        spark, "url string, encoding string", [(url, None) for url in urls]
    )
    Crawler(spark, str(tmp_path), client).crawl_files(resources_df)

    log_rows = read_rows(tmp_path, "file_payloads")
    assert sorted((row["url"], row["content"]) for row in log_rows) == [
        (url, url.encode()) for url in sorted(urls)
    ]
    assert len({row["payload_id"] for row in log_rows}) == len(urls)
    assert len(list(tmp_path.glob("file_payloads.parquet/part-00000-*"))) <= 20


def test_batch_size_stops_growing_when_servers_are_slow():
    now, batch_sizes = 0, []
    for first, last in iter_adaptive_ranges(100, seconds=30, clock=lambda: now):
        assert first == sum(batch_sizes)
        batch_sizes.append(last - first + 1)
        now += 10 * batch_sizes[-1]
    assert sum(batch_sizes) == 100 and max(batch_sizes) == 3


def make_fake_awards_portal(paged, holder, stop=False):
    """Return a client serving two synthetic awards, as single-record pages or as a file."""
    values = ("2020", "X", "X", "p", "7", holder, "5", "2020-01-31")
    awards = [dict(zip(AWARD_COLUMNS, (record_id, *values))) for record_id in "12"]
    resource = {
        "id": "r",
        "name": AWARDS_SLUG,
        "url": f"{API_URL}/a.json",
        "datastore_active": paged,
    }

    def fake_get(url, timeout):
        query = dict(parse_qsl(urlsplit(url).query))
        if not query:
            assert not paged, "the file is only a fallback"
            return Response(200, None, json.dumps(awards).encode())
        if stop and query.get("offset") == "1":
            raise RuntimeError("made-up stop")
        records = awards[int(query.get("offset", 0)) :][:1]
        result = {"resources": [resource], "records": records, "total": len(awards)}
        return Response(
            200, None, json.dumps({"success": True, "result": result}).encode()
        )

    return Client(fake_get, connections=2)


def run_crawl(spark, crawl_dir, client):
    datasets_df = make_df(spark, "dataset_id string", [("d",)])
    crawl_portal(
        Crawler(spark, str(crawl_dir), client, all_files=False), datasets_df, API_URL
    )


@pytest.mark.parametrize("paged", [True, False], ids=["pages", "files"])
def test_crawl_to_warehouse_reports_end_to_end(spark, tmp_path, capsys, paged):
    def run_cli(*args):
        assert main([*args, "--warehouse", str(tmp_path / "warehouse")]) == 0

    run_crawl(spark, tmp_path / "data", make_fake_awards_portal(paged, "Ana"))
    run_cli("refresh", "--data", str(tmp_path / "data"))
    for name in ("star_report", "cohort_retention"):
        run_cli("run", name, "--output", str(tmp_path / f"{name}.parquet"))
    assert [*read_rows(tmp_path, "star_report")[0].values()] == [
        2020,
        "Tri 1º",
        "P",
        2,
        1,
        10.0,
    ]
    assert len(read_rows(tmp_path, "cohort_retention")) == 1

    capsys.readouterr()
    run_cli("where", "gold.bolsistas")
    assert_rows_equal(
        spark.read.parquet(capsys.readouterr().out.strip()), [("7", "Ana")]
    )


def test_new_crawl_replaces_previous_crawl_only_on_completion(spark, tmp_path):
    def read_holders():
        return (
            union_pages(spark, str(tmp_path))
            .filter("column_name = 'bolsista'")
            .select("cell")
        )

    run_crawl(spark, tmp_path, make_fake_awards_portal(True, "Ana"))
    with pytest.raises(PythonException, match="made-up stop"):
        run_crawl(spark, tmp_path, make_fake_awards_portal(True, "Bia", stop=True))
    assert_rows_equal(read_holders(), [("Ana",)] * 2)
    run_crawl(spark, tmp_path, make_fake_awards_portal(True, "Bia"))
    assert_rows_equal(read_holders(), [("Bia",)] * 2)


def test_retries_only_transient_failures_and_does_not_refetch_successes(
    spark, tmp_path
):
    requested_urls = []

    def fake_get(url, timeout):
        requested_urls.append(url)
        status = (
            404
            if url.endswith("gone")
            else [None, 429, 200][requested_urls.count(url) - 1]
        )
        return Response(
            status,
            None,
            b"[" if url.endswith("cut") else b"[%d]" % requested_urls.count(url),
        )

    crawler = Crawler(
        spark, str(tmp_path), Client(fake_get, connections=2, first_pause_seconds=0)
    )
    requests_df = make_df(
        spark, "path string", [("flaky",), ("gone",), ("cut",), ("flaky",)]
    )
    crawler.crawl_endpoints(requests_df, API_URL)
    responses_df = crawler.crawl_endpoints(requests_df, API_URL).select(
        "path", "status", "body"
    )
    assert_rows_equal(
        responses_df,
        [("flaky", 200, "[3]"), *[("gone", 404, "[1]"), ("cut", 200, "[")] * 2],
    )
