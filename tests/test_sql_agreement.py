"""Check every batch job with an exact result against its reference SQL query."""

import pytest

from ledgerleaf.plans import (
    audit,
    audit_sql,
    balances,
    balances_sql,
    controls,
    controls_sql,
    customers,
    customers_sql,
    inspection,
    inspection_sql,
    intake,
    intake_sql,
    ledger,
    ledger_sql,
    monitoring,
    monitoring_sql,
    publishing,
    publishing_sql,
    routing,
    routing_sql,
    service,
    service_sql,
    single_statement,
    single_statement_sql,
    statements,
    statements_sql,
    tracking,
    tracking_sql,
    transfers,
    transfers_sql,
    upkeep,
    upkeep_sql,
)
from tests.support import assert_matches_sql

JOBS = {
    single_statement.account_statement: single_statement_sql.ACCOUNT_STATEMENT,
    single_statement.account_statement_csv: single_statement_sql.ACCOUNT_STATEMENT,
    single_statement.account_statement_document: single_statement_sql.ACCOUNT_STATEMENT_DOCUMENT,
    statements.batch_statements: statements_sql.BATCH_STATEMENTS,
    statements.mini_statements: statements_sql.MINI_STATEMENTS,
    statements.monthly_statement_run: statements_sql.MONTHLY_STATEMENT_RUN,
    statements.customer_consolidated_statements: statements_sql.CUSTOMER_CONSOLIDATED_STATEMENTS,
    statements.statements_as_of_request: statements_sql.STATEMENTS_AS_OF_REQUEST,
    publishing.batch_csv_export: publishing_sql.BATCH_CSV_EXPORT,
    publishing.batch_statement_documents: publishing_sql.BATCH_STATEMENT_DOCUMENTS,
    intake.validate_request_forms: intake_sql.VALIDATE_REQUEST_FORMS,
    intake.request_receipts: intake_sql.REQUEST_RECEIPTS,
    intake.submit_requests: intake_sql.SUBMIT_REQUESTS,
    intake.assign_request_sequence: intake_sql.ASSIGN_REQUEST_SEQUENCE,
    routing.route_requests: routing_sql.ROUTE_REQUESTS,
    routing.empty_requests: routing_sql.EMPTY_REQUESTS,
    routing.reusable_requests: routing_sql.REUSABLE_REQUESTS,
    tracking.request_status_upsert: tracking_sql.REQUEST_STATUS_UPSERT,
    tracking.track_requests: tracking_sql.TRACK_REQUESTS,
    tracking.tracking_view: tracking_sql.TRACKING_VIEW,
    tracking.requester_tracking_board: tracking_sql.REQUESTER_TRACKING_BOARD,
    tracking.status_at_lookup: tracking_sql.STATUS_AT_LOOKUP,
    tracking.request_turnaround: tracking_sql.REQUEST_TURNAROUND,
    tracking.request_backlog_hourly: tracking_sql.REQUEST_BACKLOG_HOURLY,
    upkeep.requeue_stalled_requests: upkeep_sql.STALLED_REQUESTS,
    upkeep.download_link_problems: upkeep_sql.DOWNLOAD_LINK_PROBLEMS,
    ledger.ledger_staging_violations: ledger_sql.LEDGER_STAGING_VIOLATIONS,
    ledger.ledger_staging_load: ledger_sql.LEDGER_STAGING_LOAD,
    ledger.ledger_upsert: ledger_sql.LEDGER_UPSERT,
    ledger.ledger_version_history: ledger_sql.LEDGER_VERSION_HISTORY,
    ledger.late_posting_report: ledger_sql.LATE_POSTING_REPORT,
    balances.statement_totals: balances_sql.STATEMENT_TOTALS,
    balances.statement_running_balances: balances_sql.STATEMENT_RUNNING_BALANCES,
    balances.account_daily_balances: balances_sql.ACCOUNT_DAILY_BALANCES,
    balances.average_monthly_balances: balances_sql.AVERAGE_MONTHLY_BALANCES,
    controls.ledger_quality_report: controls_sql.LEDGER_QUALITY_REPORT,
    controls.debit_credit_mismatches: controls_sql.DEBIT_CREDIT_MISMATCHES,
    controls.branch_journal_totals: controls_sql.BRANCH_JOURNAL_TOTALS,
    controls.duplicate_postings: controls_sql.DUPLICATE_POSTINGS,
    controls.transfer_leg_reconciliation: controls_sql.TRANSFER_LEG_RECONCILIATION,
    controls.account_link_gaps: controls_sql.ACCOUNT_LINK_GAPS,
    customers.customer_headers: customers_sql.CUSTOMER_HEADERS,
    customers.statement_headers: customers_sql.STATEMENT_HEADERS,
    customers.customer_column_profile: customers_sql.CUSTOMER_COLUMN_PROFILE,
    customers.customer_master_resolution: customers_sql.CUSTOMER_MASTER_RESOLUTION,
    customers.duplicate_customer_groups: customers_sql.DUPLICATE_CUSTOMER_GROUPS,
    customers.similar_customer_names: customers_sql.SIMILAR_CUSTOMER_NAMES,
    customers.customer_name_variants: customers_sql.CUSTOMER_NAME_VARIANTS,
    audit.disclosed_periods: audit_sql.DISCLOSED_PERIODS,
    audit.staff_access_audit: audit_sql.STAFF_ACCESS_AUDIT,
    audit.posting_disclosure_trace: audit_sql.POSTING_DISCLOSURE_TRACE,
    monitoring.dormant_account_reactivations: monitoring_sql.DORMANT_ACCOUNT_REACTIVATIONS,
    monitoring.daily_turnover_over_profile: monitoring_sql.DAILY_TURNOVER_OVER_PROFILE,
    monitoring.recurring_payments: monitoring_sql.RECURRING_PAYMENTS,
    monitoring.peak_debit_outflow: monitoring_sql.PEAK_DEBIT_OUTFLOW,
    transfers.exposed_funds_trace: transfers_sql.EXPOSED_FUNDS_TRACE,
    publishing.preview_documents: publishing_sql.BATCH_STATEMENT_DOCUMENTS,
    ledger.ledger_after_writes: ledger_sql.LEDGER_UPSERT,
    tracking.requests_after_updates: tracking_sql.REQUEST_STATUS_UPSERT,
    intake.validate_stored_requests: intake_sql.VALIDATE_STORED_REQUESTS,
    publishing.republish_corrected_reports: publishing_sql.REPUBLISH_CORRECTED_REPORTS,
}

VIEWS = {
    inspection.declared_ledger: inspection_sql.DECLARED_LEDGER,
    inspection.request_serial_numbers: inspection_sql.REQUEST_SERIAL_NUMBERS,
    inspection.account_ledger: inspection_sql.ACCOUNT_LEDGER,
    inspection.period_ledger: inspection_sql.PERIOD_LEDGER,
    inspection.printed_postings: inspection_sql.FORMATTED_POSTINGS,
    customers.account_owner_headers: customers_sql.ACCOUNT_OWNER_HEADERS,
    inspection.request_postings: inspection_sql.REQUEST_POSTINGS,
    inspection.printed_headers: inspection_sql.PDF_HEADERS,
    inspection.request_line_counts: inspection_sql.REQUEST_LINE_COUNTS,
    inspection.posting_line_numbers: inspection_sql.POSTING_LINE_NUMBERS,
    inspection.statement_page_index: inspection_sql.STATEMENT_PAGE_INDEX,
    inspection.customer_record: inspection_sql.CUSTOMER_RECORD,
    inspection.period_end_map: inspection_sql.PERIOD_END_MAP,
    inspection.write_date_map: inspection_sql.WRITE_DATE_MAP,
    inspection.posting_date_map: inspection_sql.POSTING_DATE_MAP,
    inspection.posting_time_map: inspection_sql.POSTING_TIME_MAP,
    inspection.sign_map: inspection_sql.SIGN_MAP,
    inspection.amount_map: inspection_sql.AMOUNT_MAP,
    inspection.posting_sides: inspection_sql.POSTING_SIDES,
    inspection.customer_addresses: inspection_sql.CUSTOMER_ADDRESSES,
    inspection.doc_type_map: inspection_sql.DOC_TYPE_MAP,
    inspection.form_stamps: inspection_sql.FORM_JOB_IDS_AND_DATES,
    inspection.report_names: inspection_sql.REPORT_NAMES,
    inspection.printed_marks: inspection_sql.PDF_WATERMARKS_AND_FOOTERS,
}


def name_of(job):
    return job.__name__


@pytest.mark.parametrize("job", JOBS, ids=name_of)
def test_job_matches_sql_on_sample_data(spark, sample, job):
    assert_matches_sql(job(spark, sample), sample, JOBS[job])


@pytest.mark.parametrize("job", JOBS | VIEWS, ids=name_of)
def test_job_matches_sql_on_edge_cases_with_hot_keys_sliced(
    spark, awkward, cluster_plans, job
):
    assert assert_matches_sql(job(spark, awkward), awkward, (JOBS | VIEWS)[job]) > 0


def test_fulfilled_requests_match_sql_excluding_links(spark, awkward, cluster_plans):
    result_df = service.fulfil_submitted_requests(spark, awkward).drop("link_download")
    assert_matches_sql(result_df, awkward, service_sql.FULFILLED_REQUESTS)


def test_form_outcomes_match_sql_excluding_links(spark, awkward, cluster_plans):
    result_df = service.form_to_download(spark, awkward).drop("download")
    assert_matches_sql(result_df, awkward, service_sql.FORM_OUTCOMES)
