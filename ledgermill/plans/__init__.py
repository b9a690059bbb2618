"""Jobs that modify a warehouse. Each job logs its steps and is safe to rerun after a failure."""

from ledgermill.errors import CheckFailed, ConstraintViolated, WriteConflict
from ledgermill.plans.corrections import (
    replace_turnover_period,
    reprice_after_rate_files,
    rerun_backdated_postings,
)
from ledgermill.plans.csv_load import load_csv_folder, posting_control_totals
from ledgermill.plans.feed_load import (
    append_postings,
    check_feeds,
    merge_account_history,
    reload_postings,
    upsert_balances,
)
from ledgermill.plans.file_repairs import back_out_delivery, release_quarantine
from ledgermill.plans.form101 import (
    build_f101,
    export_f101_csv,
    load_f101,
    published_report_path,
    refresh_report_view,
    restate_f101,
)
from ledgermill.plans.inferred_load import (
    inferred_tables,
    load_inferred_tables,
    profile_inferred_tables,
)
from ledgermill.plans.maintenance import compact_table, file_counts, unused_folders
from ledgermill.plans.mart_checks import mart_control_totals, verify_marts
from ledgermill.plans.marts import (
    build_daily_marts,
    build_turnover_mart,
    close_one_day,
    resume_daily_marts,
)
from ledgermill.plans.month_close import close_month
from ledgermill.plans.setup import (
    adopt_tables,
    describe_tables,
    init_tables,
    register_views,
)
from ledgermill.plans.writes import append_rows, replace_period, truncate_reload

__all__ = [
    "CheckFailed",
    "ConstraintViolated",
    "WriteConflict",
    "adopt_tables",
    "append_postings",
    "append_rows",
    "back_out_delivery",
    "build_daily_marts",
    "build_f101",
    "build_turnover_mart",
    "check_feeds",
    "close_month",
    "close_one_day",
    "compact_table",
    "describe_tables",
    "export_f101_csv",
    "file_counts",
    "inferred_tables",
    "init_tables",
    "load_csv_folder",
    "load_f101",
    "load_inferred_tables",
    "mart_control_totals",
    "merge_account_history",
    "posting_control_totals",
    "profile_inferred_tables",
    "published_report_path",
    "refresh_report_view",
    "register_views",
    "release_quarantine",
    "reload_postings",
    "replace_period",
    "replace_turnover_period",
    "reprice_after_rate_files",
    "rerun_backdated_postings",
    "restate_f101",
    "resume_daily_marts",
    "truncate_reload",
    "unused_folders",
    "upsert_balances",
    "verify_marts",
]
