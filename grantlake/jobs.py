"""Registry of the jobs that the CLI can run by name."""

from grantlake.entities import people, spellings
from grantlake.learning import amounts, forecast, programmes, segments
from grantlake.plans import (
    build,
    export,
    extract,
    load,
    merge,
    recrawl,
    refresh,
    report,
    seeds,
    statistics,
)
from grantlake.quality import (
    audit,
    cells,
    landed_files,
    portals,
    record_ids,
    repairs,
    star_keys,
)
from grantlake.reports import (
    funding,
    periods,
    restatements,
    scholarships,
    sketches,
    star,
)
from grantlake.sources import (
    catalogs,
    csv_payloads,
    endpoints,
    envelopes,
    json_payloads,
    pages,
    payloads,
)
from grantlake.streaming import awards, backfill, extraction

# Each job takes a SparkSession and a data directory. Jobs that persist data also take a warehouse.
BATCH_JOBS = {
    job.__name__: job
    for job in (
        refresh.medallion_refresh,
        extract.portal_extract,
        extract.source_fallback,
        seeds.portal_seed_files,
        recrawl.portal_recrawl,
        report.portal_warehouse_report,
        statistics.endpoint_extract,
        statistics.endpoint_refresh,
        statistics.enrolment_gold,
        load.bronze_load,
        load.bronze_reload,
        load.bronze_seed_tables,
        load.portal_bronze_load,
        build.warehouse_build,
        build.raw_awards,
        build.silver_awards,
        build.fact_awards,
        build.dim_holders,
        build.dim_institutions,
        build.dim_calendar,
        merge.awards_merge,
        merge.incremental_gold,
        merge.award_history,
        export.csv_sink,
        export.fact_text_export,
        export.awards_wide,
        export.gold_database_publish,
        envelopes.validate_envelopes,
        catalogs.catalog_resources,
        catalogs.resource_slugs,
        pages.paged_scan,
        pages.union_pages,
        payloads.payload_format,
        payloads.fetch_payloads,
        csv_payloads.decode_payloads,
        csv_payloads.delimiter_fallback,
        csv_payloads.csv_text_scan,
        csv_payloads.csv_skip_bad_lines,
        json_payloads.json_flatten_scan,
        endpoints.endpoint_fanout,
        endpoints.endpoint_fallback,
        star.star_report,
        star.star_coverage,
        periods.calendar_period_totals,
        periods.monthly_release_series,
        funding.institution_ranking,
        funding.programme_year_growth,
        funding.funding_concentration,
        scholarships.scholarship_summary,
        scholarships.scholarship_institution,
        scholarships.cohort_retention,
        restatements.totals_as_known,
        sketches.approx_distinct_holders,
        sketches.approx_amount_quantiles,
        sketches.frequent_keys,
        star_keys.model_tests,
        cells.cast_rejects,
        repairs.quarantine_repair,
        cells.awards_column_profile,
        record_ids.repeated_record_ids,
        record_ids.record_id_gaps,
        audit.amount_outliers,
        audit.concurrent_scholarships,
        audit.holder_name_ranks,
        audit.audit_sample,
        portals.catalog_changes,
        portals.portal_health,
        portals.duplicate_payloads,
        portals.endpoint_coverage,
        landed_files.landed_schema_drift,
        landed_files.landed_type_drift,
        landed_files.landed_version_diff,
        landed_files.similar_landed_files,
        spellings.institution_entities,
        spellings.holder_entities,
        people.holder_linkage_model,
        amounts.amount_imputation,
        programmes.programme_imputation,
        segments.institution_segments,
        forecast.spend_forecast,
        backfill.stream_silver_ingest,
        backfill.stream_holder_dimension,
        backfill.stream_change_upsert,
        backfill.stream_monthly_totals,
        backfill.stream_page_progress,
        backfill.stream_fetch_errors,
    )
}

# Maps each streaming job name to its function and the source table expected in its input directory.
STREAMING_JOBS = {
    "silver": (awards.ingest_silver, "award_records"),
    "holders": (awards.maintain_holders, "award_records"),
    "monthly_totals": (awards.maintain_monthly_totals, "award_records"),
    "changed_facts": (awards.maintain_changed_facts, "award_changes"),
    "page_progress": (extraction.track_pages, "datastore_pages"),
    "fetch_errors": (extraction.watch_errors, "endpoint_responses"),
}
