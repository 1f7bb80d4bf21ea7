"""Each job against its reference SQL run by DuckDB on the same tables."""

import pytest

from tests.conftest import duck, normalise
from tidewater.plans import increments, loads, reports, runlog
from tidewater.sources import responses
from tidewater.streaming import jobs as streams

CASES = [
    (reports.user_summary_job, reports.USER_SUMMARY_SQL),
    (reports.category_summary_job, reports.CATEGORY_SUMMARY_SQL),
    (reports.cart_details_job, reports.CART_DETAILS_SQL),
    (reports.user_summary_corrected_job, reports.USER_SUMMARY_CORRECTED_SQL),
    (reports.category_sales_by_line_job, reports.CATEGORY_SALES_BY_LINE_SQL),
    (reports.user_category_spend_job, reports.USER_CATEGORY_SPEND_SQL),
    (reports.orphan_cart_lines_job, reports.ORPHAN_CART_LINES_SQL),
    (reports.hot_user_share_job, reports.HOT_USER_SHARE_SQL),
    (reports.category_summary_per_snapshot_job, reports.CATEGORY_SUMMARY_PER_SNAPSHOT_SQL),
    (reports.user_spend_per_snapshot_job, reports.USER_SPEND_PER_SNAPSHOT_SQL),
    (loads.clean_users_job, loads.CLEAN_USERS_SQL),
    (loads.clean_products_job, loads.CLEAN_PRODUCTS_SQL),
    (loads.clean_carts_job, loads.CLEAN_CARTS_SQL),
    (loads.unwrap_product_envelopes, loads.UNWRAP_PRODUCT_ENVELOPES_SQL),
    (loads.high_water_marks, loads.HIGH_WATER_MARKS_SQL),
    (loads.transform_all_feeds, loads.TRANSFORM_ALL_FEEDS_SQL),
    (loads.load_reconciliation, loads.LOAD_RECONCILIATION_SQL),
    (loads.late_arrivals, loads.LATE_ARRIVALS_SQL),
    (loads.unloaded_changes, loads.UNLOADED_CHANGES_SQL),
    (loads.duplicate_records_in_snapshot, loads.DUPLICATE_RECORDS_IN_SNAPSHOT_SQL),
    (loads.snapshot_changes, loads.SNAPSHOT_CHANGES_SQL),
    (loads.envelope_record_counts, loads.ENVELOPE_RECORD_COUNTS_SQL),
    (loads.price_boundary_products, loads.PRICE_BOUNDARY_PRODUCTS_SQL),
    (loads.category_text_variants, loads.CATEGORY_TEXT_VARIANTS_SQL),
    (loads.user_text_issues, loads.USER_TEXT_ISSUES_SQL),
    (loads.cart_total_mismatch, loads.CART_TOTAL_MISMATCH_SQL),
    (loads.empty_carts, loads.EMPTY_CARTS_SQL),
    (loads.repeated_cart_lines, loads.REPEATED_CART_LINES_SQL),
    (loads.carts_with_unknown_user, loads.CARTS_WITH_UNKNOWN_USER_SQL),
    (responses.parse_feed_responses, responses.PARSE_FEED_RESPONSES_SQL),
    (responses.quarantine_bad_responses, responses.QUARANTINE_BAD_RESPONSES_SQL),
    (responses.failed_responses_by_status, responses.FAILED_RESPONSES_BY_STATUS_SQL),
    (responses.parse_response_cart_lines, responses.PARSE_RESPONSE_CART_LINES_SQL),
    (runlog.run_log_duplicates, runlog.RUN_LOG_DUPLICATES_SQL),
    (runlog.last_successful_run_job, runlog.LAST_SUCCESSFUL_RUN_SQL),
    (runlog.run_log_health, runlog.RUN_LOG_HEALTH_SQL),
    (runlog.missing_runs, runlog.MISSING_RUNS_SQL),
    (increments.incremental_reports, increments.INCREMENTAL_REPORTS_SQL),
    (streams.streaming_run_log_status_counts, streams.STREAMING_RUN_LOG_STATUS_COUNTS_SQL),
    (streams.streaming_response_quarantine, streams.STREAMING_RESPONSE_QUARANTINE_SQL),
]

OPEN_COLUMNS = {"last_updated", "load_timestamp"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, data_root, scale, job, sql):
    tables_dir = f"{data_root}/{scale}"
    df = job(spark, tables_dir)
    got = normalise(df.collect(), df.columns, OPEN_COLUMNS)
    con = duck(tables_dir)
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    want = normalise(res.fetchall(), cols, OPEN_COLUMNS)
    assert [c for c in df.columns] == cols
    assert got == want
