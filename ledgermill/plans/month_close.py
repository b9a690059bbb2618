"""Month-end close pipeline, from a folder of CSV files to the published report."""

from __future__ import annotations

from datetime import date

from ledgermill.periods import Period
from ledgermill.plans.csv_load import QUARANTINE_ROWS, load_csv_folder
from ledgermill.plans.form101 import build_f101, refresh_report_view
from ledgermill.plans.marts import build_daily_marts
from ledgermill.schemas import LOADED_FILES
from ledgermill.sources.etl_log import RunLog
from ledgermill.sources.warehouse import Warehouse


def close_month(
    warehouse: Warehouse, folder: str, month: date, allow_empty: bool = False
) -> None:
    """Load ``folder``, build the marts and Form 101 for the month containing ``month``, and publish the report.

    An interrupted run resumes after the last completed stage, unless newly loaded files invalidate
    the checkpoint. Rerunning a completed close starts from the beginning. No file is loaded twice.
    """
    period = Period.month(month)
    stages = {
        "marts": lambda: build_daily_marts(warehouse, period, allow_empty),
        "report": lambda: build_f101(
            warehouse, period, rebuild_marts=False, allow_empty=allow_empty
        ),
        "publish": lambda: refresh_report_view(warehouse),
    }
    checkpoint_key = f"month_close:{period.start}"
    with RunLog(warehouse, "month_close", period=period) as log:
        # The load tracks its own progress per file, so it is a no-op if it already completed.
        load_csv_folder(warehouse, folder, on_error=QUARANTINE_ROWS)
        n_files = warehouse.read(LOADED_FILES).where("loaded").count()
        checkpoint = warehouse.mark(checkpoint_key)
        completed_stages = (
            checkpoint["finished"]
            if checkpoint and checkpoint["n_files"] == n_files
            else []
        )
        if completed_stages:
            log.info("resume", after=completed_stages[-1])
        for name, run_stage in stages.items():
            if name not in completed_stages:
                run_stage()
                completed_stages.append(name)
                checkpoint = (
                    {"n_files": n_files, "finished": completed_stages}
                    if len(completed_stages) < len(stages)
                    else None
                )
                warehouse.publish(marks={checkpoint_key: checkpoint})
                log.info("stage", finished=name)
