"""Compare jobs with their reference SQL queries on realistic, edge-case and empty datasets."""

import pytest

from accessio.jobs import (
    checks,
    checks_sql,
    exchange,
    exchange_sql,
    loads,
    loads_sql,
    maintenance,
    maintenance_sql,
    previews,
    previews_sql,
    profiling,
    profiling_sql,
    refresh,
    refresh_sql,
    reports,
    reports_sql,
    requests,
    requests_sql,
    staging,
    staging_sql,
)
from accessio.streaming import (
    deliveries,
    deliveries_sql,
    monitors,
    monitors_sql,
    specimen_calls,
    specimen_calls_sql,
)
from tests.support.compare import assert_matches_sql

REFERENCE_QUERIES = {
    loads.load_first: loads_sql.INITIAL_CATALOGUE,
    loads.load_incremental: loads_sql.UPDATED_CATALOGUE,
    loads.load_ignoring_case: loads_sql.UPDATED_CATALOGUE_IGNORING_CASE,
    loads.load_by_majority: loads_sql.UPDATED_CATALOGUE_BY_MAJORITY,
    loads.normalize_staging: loads_sql.REPEATED_LOAD_TABLE_SIZES,
    loads.rebuild_tables: loads_sql.REBUILD_TABLE_SIZES,
    loads.quarantine_staging: loads_sql.REJECTED_RECORDS,
    loads.load_order_lines: loads_sql.ORDER_LINES_WITH_OFFERS,
    loads.finish_load: loads_sql.VISITS_AFTER_LOAD,
    staging.clean_staging: staging_sql.CLEAN_RECORDS,
    staging.number_specimen_copies: staging_sql.RANKED_DUPLICATES,
    staging.cleaning_audit: staging_sql.CLEANING_COUNTS,
    staging.reconcile_staging: staging_sql.STAGING_CATALOGUE_DIFF,
    staging.assign_gathering_keys: staging_sql.NUMBERED_NEW_VISITS,
    staging.resolve_gathering_keys: staging_sql.RESOLVED_GATHERINGS,
    refresh.load_taxa: refresh_sql.REFRESHED_TAXA,
    refresh.load_sites: refresh_sql.REFRESHED_SITES,
    refresh.load_collectors: refresh_sql.ADDED_COLLECTORS,
    refresh.load_collectors_ignoring_case: refresh_sql.COLLECTORS_BY_SPELLING,
    refresh.load_gatherings: refresh_sql.ADDED_GATHERINGS,
    refresh.load_specimens: refresh_sql.ADDED_SPECIMENS,
    refresh.load_if_empty: refresh_sql.SEEDING_OUTCOMES,
    refresh.upsert_sites: refresh_sql.MERGED_SITES,
    exchange.import_csv_files: exchange_sql.IMPORTED_RECORDS,
    exchange.import_errors: exchange_sql.IMPORT_ERRORS,
    exchange.import_and_load: exchange_sql.IMPORTED_SPECIMENS,
    exchange.staging_file_round_trip: exchange_sql.RECORDS_IN_BOTH_FORMATS,
    exchange.export_catalogue: exchange_sql.CATALOGUE_BY_YEAR,
    requests.insert_specimens: requests_sql.SPECIMEN_INSERT_OUTCOMES,
    requests.insert_taxa: requests_sql.TAXON_INSERT_OUTCOMES,
    requests.insert_gatherings: requests_sql.GATHERING_INSERT_OUTCOMES,
    requests.delete_specimens: requests_sql.REMAINING_SPECIMENS,
    requests.delete_taxa: requests_sql.TAXON_DELETE_OUTCOMES,
    requests.delete_gatherings: requests_sql.GATHERING_DELETE_OUTCOMES,
    requests.lookup_specimens: requests_sql.FOUND_SPECIMENS,
    requests.lookup_taxa: requests_sql.FOUND_TAXA,
    requests.lookup_gatherings: requests_sql.FOUND_GATHERINGS,
    checks.check_lengths: checks_sql.LENGTH_VIOLATIONS,
    checks.check_not_null: checks_sql.NOT_NULL_VIOLATIONS,
    checks.check_key_conflicts: checks_sql.CONFLICTING_IDS,
    checks.check_foreign_keys: checks_sql.MISSING_PARENTS,
    checks.check_delete_restrict: checks_sql.REFERENCED_DELETE_TARGETS,
    checks.audit_stored_tables: checks_sql.CONSTRAINT_VIOLATION_COUNTS,
    checks.check_site_coordinates: checks_sql.SITE_COORDINATES,
    checks.check_collector_travel: checks_sql.IMPLAUSIBLE_TRAVEL_DAYS,
    checks.check_taxonomy_parents: checks_sql.TAXONOMY_CONFLICTS,
    profiling.profile_staging: profiling_sql.COLUMN_PROFILES,
    profiling.check_dependencies: profiling_sql.DEPENDENCY_COUNTS,
    maintenance.withdraw_gatherings: maintenance_sql.WITHDRAWN_ROWS,
    maintenance.purge_unused_rows: maintenance_sql.PURGED_ROWS,
    maintenance.merge_repeated_parents: maintenance_sql.GATHERING_SURVIVORS,
    maintenance.restore_tables: maintenance_sql.TABLE_SIZES,
    maintenance.compact_tables: maintenance_sql.TABLE_SIZES,
    reports.taxonomy_rollup: reports_sql.TAXONOMY_TOTALS,
    reports.site_diversity: reports_sql.SITE_DIVERSITY,
    reports.top_taxa_per_site: reports_sql.TOP_TAXA,
    reports.taxon_ranges: reports_sql.TAXON_RANGES,
    reports.collector_trips: reports_sql.TRIPS,
    reports.collection_growth: reports_sql.YEARLY_GROWTH,
    reports.taxon_cooccurrence: reports_sql.TAXON_PAIRS,
    deliveries.stream_clean_staging: deliveries_sql.FIRST_NEW_RECORDS,
    monitors.stream_daily_quality: monitors_sql.DAILY_ENTRY_COUNTS,
    monitors.stream_key_conflicts: monitors_sql.CONFLICT_HISTORY,
    specimen_calls.stream_specimen_calls: specimen_calls_sql.SPECIMENS_AFTER_CALLS,
    previews.staged_rows: previews_sql.STAGED_ROWS,
    previews.stored_rows: previews_sql.STORED_ROWS,
    previews.converted_ids: previews_sql.CONVERTED_IDS,
    previews.converted_dates: previews_sql.CONVERTED_DATES,
    previews.complete_records: previews_sql.COMPLETE_RECORDS,
    previews.staged_collectors: previews_sql.STAGED_COLLECTORS,
    previews.offered_taxa: previews_sql.CANDIDATE_TAXA,
    previews.latest_records: previews_sql.LATEST_RECORDS,
    previews.numbered_gatherings: previews_sql.NUMBERED_GATHERINGS,
    previews.next_collector_ids: previews_sql.NEXT_COLLECTOR_IDS,
    previews.matched_collectors: previews_sql.MATCHED_COLLECTORS,
    previews.matched_gatherings: previews_sql.MATCHED_GATHERINGS,
    previews.stored_values: previews_sql.STORED_VALUES,
    previews.unstored_records: previews_sql.NEW_RECORDS,
    previews.unstored_visits: previews_sql.NEW_VISITS,
    previews.taken_specimen_ids: previews_sql.DUPLICATE_SPECIMEN_IDS,
    previews.records_at_unknown_sites: previews_sql.RECORDS_AT_UNKNOWN_SITES,
}


@pytest.mark.parametrize("job", REFERENCE_QUERIES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(
    spark, on_each, sample_dir, awkward_dirs, empty_dir, job
):
    def check(data_dir):
        assert_matches_sql(job(spark, data_dir), REFERENCE_QUERIES[job], data_dir)

    on_each(check, sample_dir, awkward_dirs[0], empty_dir)
