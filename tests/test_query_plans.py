"""Check physical plans for the shuffle, broadcast and Python UDF usage that matters at scale."""

import re

import pytest

from grantlake.models import gold
from grantlake.models.silver import read_releases, read_silver
from grantlake.plans import extract
from grantlake.quality.audit import outliers, stratified_sample
from grantlake.reports.funding import top_institutions
from grantlake.sinks.landing import assemble_parts
from grantlake.sources import csv_payloads, pages, payloads
from grantlake.sources.tables import read_table


@pytest.fixture
def plan(capsys):
    def get_physical_plan(df):
        df.explain()
        return capsys.readouterr().out

    return get_physical_plan


@pytest.mark.parametrize(
    ("model", "shuffles"),
    [(gold.fact, 0), (gold.holders, 1), (gold.institutions, 1), (gold.calendar, 1)],
)
def test_models_avoid_python_udfs_and_shuffle_at_most_once(
    spark, sample_dir, plan, model, shuffles
):
    plan_text = plan(model(read_silver(spark, sample_dir)))
    assert "Python" not in plan_text and "observacao" not in plan_text
    assert plan_text.count("Exchange") == shuffles


@pytest.mark.parametrize("report", [top_institutions, stratified_sample])
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, plan, report):
    plan_lines = plan(report(read_releases(spark, sample_dir))).splitlines()
    assert any("WindowGroupLimit" in line and "Partial" in line for line in plan_lines)


def test_star_schema_join_does_not_force_broadcast(spark, sample_dir, plan):
    assert "Broadcast" not in plan(gold.read_star(spark, sample_dir).joined())


def test_small_medians_table_is_broadcast_without_shuffling_awards(
    spark, sample_dir, plan
):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20k")
    try:
        plan_text = plan(outliers(read_releases(spark, sample_dir)))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    assert "BroadcastHashJoin" in plan_text and "hashpartitioning" not in plan_text


def test_page_parsing_udf_runs_once_when_filtered(spark, sample_dir, plan):
    summaries_df = pages.summarize_pages(
        read_table(spark, sample_dir, "datastore_pages")
    )
    assert (
        plan(summaries_df.filter("accepted AND total > 0")).count("ArrowEvalPython")
        == 1
    )


def test_extraction_shuffles_page_content_twice(spark, data_dir, capsys):
    catalogs_df, *response_dfs = extract.read_portal(spark, data_dir)
    _, scan, outcomes_df = extract.plan_extraction(catalogs_df, *response_dfs)
    chunks_df = extract.render_outputs(
        outcomes_df.filter("written"), scan, *response_dfs
    )
    assemble_parts(chunks_df, ["dataset", "slug"]).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", capsys.readouterr().out)
    assert (
        sum(
            bool(re.search(r"\b(body|records|lines)#", columns))
            for columns in shuffle_inputs
        )
        == 2
    )


def test_mixed_csv_is_read_without_shuffle_or_python_udfs(spark, sample_dir, plan):
    files_df = csv_payloads.parse_csv_files(
        read_table(spark, sample_dir, "file_payloads")
    )
    plan_text = plan(csv_payloads.explode_csv_cells(files_df))
    assert "Exchange" not in plan_text and "Python" not in plan_text


def test_format_detection_prunes_content_column(spark, sample_dir, plan):
    assert "content#" not in plan(payloads.payload_format(spark, sample_dir))
