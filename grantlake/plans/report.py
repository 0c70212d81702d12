"""Reports that read only from a warehouse's published tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantlake.entities import people
from grantlake.learning import forecast
from grantlake.models.silver import to_releases
from grantlake.plans.build import SILVER, stored_star
from grantlake.plans.refresh import medallion_refresh
from grantlake.quality import audit, star_keys
from grantlake.reports import funding, periods, scholarships, sketches, star
from grantlake.sinks.warehouse import Warehouse


def _read_silver(warehouse: Warehouse) -> DataFrame:
    return warehouse.read(SILVER)


def _read_releases(warehouse: Warehouse) -> DataFrame:
    return to_releases(warehouse.read(SILVER))


# Maps each report's job name to its (reader, transform) functions.
WAREHOUSE_REPORTS: dict[str, tuple[Callable, Callable]] = {
    "star_report": (stored_star, star.quarterly_totals),
    "star_coverage": (stored_star, star.dimension_coverage),
    "model_tests": (stored_star, star_keys.star_tests),
    "calendar_period_totals": (_read_releases, periods.period_totals),
    "monthly_release_series": (_read_releases, periods.release_series),
    "institution_ranking": (_read_releases, funding.top_institutions),
    "programme_year_growth": (_read_releases, funding.yearly_growth),
    "funding_concentration": (_read_releases, funding.concentration),
    "scholarship_summary": (_read_releases, scholarships.summaries),
    "scholarship_institution": (_read_silver, scholarships.institution_per_scholarship),
    "cohort_retention": (_read_releases, scholarships.retention),
    "approx_amount_quantiles": (_read_releases, sketches.amount_quantiles),
    "amount_outliers": (_read_releases, audit.outliers),
    "concurrent_scholarships": (_read_releases, audit.overlapping_holders),
    "holder_name_ranks": (_read_silver, audit.numbered_names),
    "audit_sample": (_read_releases, audit.stratified_sample),
    "holder_linkage_model": (_read_releases, people.link_people),
    "spend_forecast": (_read_releases, forecast.next_twelve_months),
}


def run_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Run a report by name. Raises `NotPublishedError` if a required table is missing."""
    if name not in WAREHOUSE_REPORTS:
        raise ValueError(
            f"unknown report {name!r}; choose from {sorted(WAREHOUSE_REPORTS)}"
        )
    read, transform = WAREHOUSE_REPORTS[name]
    return transform(read(warehouse))


def portal_warehouse_report(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Refresh the warehouse from a portal's responses, and run the star schema report."""
    warehouse = warehouse or Warehouse.scratch(spark)
    medallion_refresh(spark, data_dir, warehouse)
    return run_report(warehouse, "star_report")
