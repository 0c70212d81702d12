"""Tests on synthetic inputs with expected results computed by hand, independently of the jobs' SQL."""

import json
from dataclasses import replace
from datetime import date

from grantlake.models import gold
from grantlake.plans import merge, statistics
from grantlake.quality import portals, star_keys
from grantlake.reports import funding, restatements
from tests.support.tables import assert_rows_equal, make_timestamp, write_tables

MINUTES_PER_DAY = 24 * 60


def make_change(change_id, changed, received=0, **fields):
    timestamps = {
        "changed_at": make_timestamp(changed),
        "received_at": make_timestamp(received),
    }
    return {"change_id": change_id, "_id": "1", **timestamps, **fields}


def test_totals_as_known(spark, tmp_path):
    awards = [
        {"_id": record_id, "ano": "2020", "valortotalprevisto": "10"}
        for record_id in "112"
    ]
    changes = [
        make_change(1, changed=5, ano="2021", valortotalprevisto="7"),
        make_change(2, changed=1, received=MINUTES_PER_DAY, ano="2019"),
        make_change(3, changed=9, received=3 * MINUTES_PER_DAY, withdrawn=True),
        make_change(4, changed=9, received=9 * MINUTES_PER_DAY, ano="NA"),
    ]
    data_dir = write_tables(tmp_path, award_records=awards, award_changes=changes)
    expected = [(date(2026, 1, day), 2020, 1, 10.0) for day in (5, 6, 7, 8)]
    expected += [(date(2026, 1, day), 2021, 1, 7.0) for day in (5, 6, 7)]
    assert_rows_equal(restatements.totals_as_known(spark, data_dir), expected)


def test_award_history(spark, tmp_path):
    changes = [
        make_change(1, 1, bolsista="Ana"),
        make_change(2, 2, bolsista="Ana", programa="not versioned"),
        make_change(3, 3, bolsista="Outvoted"),
        make_change(4, 3, bolsista="Bia"),
        make_change(5, 4, withdrawn=True),
        make_change(6, 5, bolsista="Bia"),
    ]
    history_df = merge.award_history(
        spark, write_tables(tmp_path, award_changes=changes * 2)
    )
    assert_rows_equal(
        history_df.select("version_no", "bolsista", "valid_from", "valid_to"),
        [
            (1, "Ana", make_timestamp(1), make_timestamp(3)),
            (2, "Bia", make_timestamp(3), make_timestamp(4)),
            (3, "Bia", make_timestamp(5), None),
        ],
    )


def test_funding_concentration(spark, tmp_path):
    disbursements = [
        ("2020", "a", "10"),
        ("2020", "b", "10"),
        ("2020", "c", "40"),
        ("2020", "c", "40"),
    ]
    disbursements += [("2020", "d", "-5"), ("2020", None, "99"), ("2021", "a", "3")]
    awards = [
        dict(zip(("ano", "idbolsa", "valortotalprevisto"), row))
        for row in disbursements
    ]
    # In 2020, four ordered pairs differ by 70, so the Gini coefficient is 280 / (2 * 3 * 100) = 7 / 15.
    assert_rows_equal(
        funding.funding_concentration(
            spark, write_tables(tmp_path, award_records=awards)
        ),
        [(2020, 3, 100.0, 7 / 15, 0.8), (2021, 1, 3.0, 0.0, 1.0)],
    )


def test_catalog_changes(spark, tmp_path):
    def make_crawl(crawl_id, status, *resources):
        body = json.dumps({"success": True, "result": {"resources": resources}})
        return (crawl_id, "d", make_timestamp(crawl_id), status, body)

    updated_resource = {"id": "b", "url": "new", "datastore_active": True}
    crawls = [
        make_crawl(
            1, 200, {"id": "a", "name": ""}, {"id": "b", "url": "old"}, {"id": "c"}
        ),
        make_crawl(2, 500),
        make_crawl(
            3,
            200,
            {"id": "b", "url": "old"},
            updated_resource,
            {"id": "a"},
            {"id": "e"},
            {"id": ""},
        ),
    ]
    assert_rows_equal(
        portals.catalog_changes(
            spark, write_tables(tmp_path, catalog_responses=crawls)
        ),
        [
            (3, "d", "b", "changed", "datastore_active,url"),
            (3, "d", "c", "removed", None),
            (3, "d", "e", "added", None),
        ],
    )


def test_star_tests_detect_duplicate_and_missing_dimension_keys(spark, tmp_path):
    common_fields = {"bolsista": "Ana", "datadisponibilizacao": "2020-01-31"}
    awards = [{"_id": key, "idbolsa": key, **common_fields} for key in "12"]
    star = gold.read_star(spark, write_tables(tmp_path, award_records=awards))
    single_holder_df = star.holders.filter("id_bolsa = '1'")
    invalid_star = replace(
        star,
        holders=single_holder_df.union(single_holder_df),
        institutions=star.institutions.union(star.institutions),
        calendar=star.calendar.union(star.calendar),
    )
    failures = {"bolsistas_relationship": 1, "bolsistas_unique": 1}
    failures |= {"instituicoes_unique": 2, "calendario_unique": 1}
    assert_rows_equal(
        star_keys.star_tests(invalid_star).filter("NOT passed").drop("passed"),
        failures.items(),
    )


def test_enrolment_gold_and_endpoint_coverage(spark, tmp_path):
    def make_enrolment(count, year=2020):
        return {"ano": year, "etapa": "creche", "totais": {"alunos": count}}

    bodies = {
        "m/1": json.dumps(
            [
                make_enrolment(10),
                make_enrolment("5"),
                make_enrolment(1.5),
                make_enrolment(7, "20x0"),
                3,
                {},
            ]
        ),
        "m/2": json.dumps(make_enrolment(100)),
        "m/3": "<html>",
        "all": json.dumps(make_enrolment(1000)),
    }
    data_dir = write_tables(
        tmp_path,
        federal_states=[("AA", "Alfa"), ("BB", "Beta")],
        municipalities=[("1", "Um", "AA"), ("2", "Dois", "AA"), ("3", "Três", "BB")],
        endpoint_templates=[
            (1, "towns", "m/{municipio}", False, True),
            (2, "towns", "m/{municipio}", True, True),
            (3, "nation", "all", True),
            (4, "broken", "m/{municipio}"),
        ],
        endpoint_responses=[
            (i, path, make_timestamp(), 200, bodies[path])
            for i, path in enumerate(bodies)
        ],
    )
    assert_rows_equal(
        statistics.enrolment_gold(spark, data_dir),
        [
            ("towns", "AA", "Alfa", None, 2020, "creche", 2, 4, 115),
            ("towns", "AA", "Alfa", None, None, "creche", 1, 1, 7),
            ("towns", "AA", "Alfa", None, None, None, 1, 1, None),
            ("nation", None, None, None, 2020, "creche", 1, 1, 1000),
        ],
    )
    assert_rows_equal(
        portals.endpoint_coverage(spark, data_dir).drop("rede"),
        [("AA", 3, 0, 0, 0, 1.0), ("BB", 2, 0, 0, 1, 0.5), (None, 4, 1, 1, 1, 0.5)],
    )
