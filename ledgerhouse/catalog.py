"""Registry of jobs and stored tables, keyed by name for the CLI."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerhouse import schemas
from ledgerhouse.analytics import (
    anomalies,
    balance_reports,
    estimates,
    forecast,
    segments,
    statements,
    turnover_reports,
)
from ledgerhouse.controls import (
    master_data,
    postings,
    reconciliation,
    reversals,
    sampling,
    trial_balance_checks,
)
from ledgerhouse.exchange import (
    consolidation,
    report_checks,
    report_edits,
    report_import,
    transfers,
)
from ledgerhouse.ingest import appending, layouts, loading, merging, parsing, quality
from ledgerhouse.marts import (
    balances,
    corrected_balances,
    lookups,
    trial_balance,
    turnover,
)
from ledgerhouse.monitoring import history, incidents
from ledgerhouse.network import centrality, cycles, groups, tracing
from ledgerhouse.plans import deliveries, late_postings, period_close, reclosing
from ledgerhouse.schemas import TableSpec, make_copy_spec, per_delivery
from ledgerhouse.sources.warehouse import Warehouse
from ledgerhouse.streaming import bursts, feed, live_marts, runs

_JOBS = (
    layouts.extract_file_profile,
    layouts.source_contract_check,
    parsing.scan_posting_extracts,
    quality.rejected_extract_rows,
    quality.lost_number_cells,
    quality.extract_constraint_violations,
    quality.extract_duplicate_keys,
    loading.load_warehouse,
    loading.load_balances,
    loading.load_postings,
    loading.load_accounts,
    loading.load_currencies,
    loading.load_exchange_rates,
    loading.load_ledger_accounts,
    loading.truncate_postings,
    merging.upsert_balance_snapshots,
    merging.merge_account_versions,
    merging.delivery_conflicts,
    appending.import_under_constraints,
    lookups.accounts_on_date,
    lookups.daily_rate_calendar,
    lookups.postings_in_roubles,
    turnover.account_turnover_mart,
    turnover.account_turnover_corrected,
    balances.seed_balance_mart,
    balances.balance_day_step,
    balances.account_balance_mart,
    balances.balance_run_blockers,
    corrected_balances.account_balance_corrected,
    trial_balance.form_101,
    trial_balance.form_101_corrected,
    deliveries.extracts_to_form_101,
    period_close.quarter_close,
    reclosing.reclose_after_changes,
    late_postings.rebuild_turnover_days,
    late_postings.restate_balances,
    transfers.export_postings_csv,
    transfers.form_101_csv_round_trip,
    transfers.run_log_csv_round_trip,
    transfers.database_transfer,
    report_import.import_report_files,
    report_import.report_import_errors,
    report_import.reload_edited_reports,
    report_edits.perturb_report_cells,
    report_checks.report_control_check,
    report_checks.report_revision_diff,
    consolidation.consolidate_office_reports,
    consolidation.report_continuity_check,
    master_data.version_history_faults,
    master_data.account_master_check,
    postings.unmatched_posting_legs,
    postings.missing_rate_exposure,
    postings.double_entry_check,
    postings.unbalanced_postings,
    postings.duplicate_postings,
    reversals.reversal_matching,
    reconciliation.turnover_mart_reconciliation,
    reconciliation.snapshot_reconciliation,
    sampling.audit_sample,
    trial_balance_checks.form_101_misstatement,
    trial_balance_checks.form_101_control_check,
    trial_balance_checks.unposted_balance_moves,
    balance_reports.daily_trial_balance,
    balance_reports.average_daily_balances,
    balance_reports.currency_revaluation,
    balance_reports.currency_position,
    balance_reports.dormant_accounts,
    balance_reports.negative_balance_spells,
    balance_reports.asset_balance_aging,
    turnover_reports.top_accounts_by_turnover,
    turnover_reports.unusual_turnover_days,
    turnover_reports.ledger_correspondence,
    turnover_reports.trial_balance_rollup,
    statements.account_statements,
    estimates.approx_counterparties,
    estimates.approx_amount_quantiles,
    estimates.approx_busiest_accounts,
    forecast.posting_volume_forecast,
    segments.account_segments,
    anomalies.posting_anomaly_scores,
    groups.linked_account_groups,
    centrality.money_flow_rank,
    tracing.trace_unknown_funds,
    cycles.circular_postings,
    history.run_log_report,
    history.run_log_history,
    incidents.run_failure_streaks,
    incidents.overlapping_loads,
    incidents.stale_balance_days,
    incidents.load_duration_model,
    feed.stream_posting_ingest,
    feed.stream_booking_lateness,
    bursts.stream_account_bursts,
    live_marts.stream_account_turnover,
    live_marts.stream_account_balances,
    runs.stream_run_monitor,
)

_TABLES = (
    *schemas.DETAIL_TABLES,
    *map(
        per_delivery,
        (
            *schemas.DETAIL_TABLES,
            schemas.TURNOVER_MART,
            schemas.BALANCE_MART,
            schemas.FORM_101,
        ),
    ),
    schemas.TURNOVER_MART,
    schemas.BALANCE_MART,
    schemas.FORM_101,
    turnover.CORRECTED_TURNOVER_MART,
    corrected_balances.CORRECTED_BALANCE_MART,
    trial_balance.CORRECTED_FORM_101,
    report_import.IMPORTED_REPORTS,
    report_import.CURRENT_REPORTS,
    consolidation.LATEST_OFFICE_REPORTS,
    consolidation.CONSOLIDATED_REPORT,
    live_marts.LIVE_BALANCES,
    feed.HOURLY_LATENESS,
    bursts.DEBIT_RUNS,
    quality.REJECTED_LINES,
    report_import.REJECTED_REPORTS,
    appending.REJECTED_IMPORTS,
    consolidation.FILINGS,
    consolidation.MISDATED_ROWS,
    consolidation.MISSING_REPORTS,
    balances.BLOCKED_ACCOUNTS,
    trial_balance.NON_NUMERIC_ACCOUNTS,
    late_postings.RESTATED_BALANCES,
    runs.RUN_STATES,
)

# Each job takes a SparkSession and an input directory and returns a DataFrame. Any data it writes is temporary.
JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    job.__name__: job for job in _JOBS
}
TABLES: dict[str, TableSpec] = {
    f"{spec.layer}/{spec.name}": spec
    for table in _TABLES
    for spec in (table, make_copy_spec(table))
}
# Read-only views that can be queried like tables.
VIEWS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "ds/feed_messages": feed.landed_messages,
    "dm/debit_bursts": bursts.read_bursts,
    "logs/etl_logs": lambda warehouse: warehouse.log.numbered(),
}
