"""Load a folder of CSV files into the detail tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import chain
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    when,
)

from ledgermill.functions import sum_money, to_money
from ledgermill.operators.merge import DELETED, INSERTED, UNCHANGED, UPDATED
from ledgermill.operators.validation import filter_invalid_rows, filter_valid_rows
from ledgermill.plans.file_history import (
    get_active_files,
    get_latest_file_records,
    find_free_id_offset,
    stage_replay,
)
from ledgermill.plans.writes import batch_stats, run_concurrently, stage_delete
from ledgermill.schemas import (
    DELIVERED_ROWS,
    DETAIL_TABLES,
    LOADED_FILES,
    POSTINGS,
    QUARANTINE,
    TableSpec,
)
from ledgermill.sources.csv_files import (
    BAD_HEADER,
    UTF8,
    CsvFolder,
    has_column,
    header_checks,
    build_routing_df,
    match_table_name,
)
from ledgermill.sources.etl_log import ERROR, INFO, WARNING, RunLog
from ledgermill.sources.filesystem import Folder, ListedFile
from ledgermill.sources.scratch import (
    materialize_and_measure,
    empty_dataframe,
    short_lived_scratch,
)
from ledgermill.sources.warehouse import Change, Warehouse

REJECT_FILE = "reject_file"
QUARANTINE_ROWS = "quarantine"
OnError = Literal["reject_file", "quarantine"]
EMPTY_FILE = "empty_file"
_CSV_FOLDERS_KEY = "csv_folders"


@dataclass(frozen=True)
class CsvLoadRun:
    """The result of a :func:`load_csv_folder` run."""

    warehouse: Warehouse
    run_id: int
    tables: Sequence[TableSpec]

    def files(self) -> DataFrame:
        """Return the files processed by this run, with their outcomes."""
        return self.warehouse.read(LOADED_FILES).where(col("run_id") == self.run_id)

    def summary(self) -> DataFrame:
        """Return one row per table with this run's file and row counts and the table's current row count."""
        counts_df = self.files().select(
            "table_name",
            col("loaded").cast("long").alias("files_loaded"),
            (~col("loaded")).cast("long").alias("files_failed"),
            "rows_read",
            "rows_rejected",
        )
        for spec in self.tables:
            stored_df = self.warehouse.read(spec).selectExpr(
                f"'{spec.name}' AS table_name", "1L AS rows_after"
            )
            zero_count_df = self.warehouse.spark.sql(f"SELECT '{spec.name}', 0L")
            counts_df = counts_df.unionByName(
                stored_df.union(zero_count_df), allowMissingColumns=True
            )
        sums = (
            coalesce(F.sum(name), lit(0)).alias(name) for name in counts_df.columns[1:]
        )
        return counts_df.groupBy("table_name").agg(*sums)


def load_csv_folder(
    warehouse: Warehouse,
    folder: str,
    tables: Sequence[TableSpec] = DETAIL_TABLES,
    on_error: OnError = REJECT_FILE,
    file_filter: Column | None = None,
    files_per_step: int = 10_000,
    warn_of_others: bool = True,
) -> CsvLoadRun:
    """Load the files named ``<table>.csv`` under ``folder``, ordered by path, then line number.

    Rows are upserted on their table's key. Postings from files without an id column are appended
    with generated ids. An invalid header or row rejects the whole file, unless ``on_error`` is
    ``quarantine``, which quarantines only the invalid rows. ``file_filter`` selects the files to load.

    Each batch of up to ``files_per_step`` files is published together with its load records, so the
    job can be restarted at any point. Reloading a folder gives the same result as a fresh load:
    unchanged files are skipped, modified files replace their previous content, and late-arriving
    files are applied in path order. Files deleted from the folder remain loaded.
    """
    if on_error not in (REJECT_FILE, QUARANTINE_ROWS):
        raise ValueError(
            f"on_error must be {REJECT_FILE!r} or {QUARANTINE_ROWS!r}, not {on_error!r}"
        )
    with RunLog(warehouse, *(spec.name for spec in tables), folder=folder) as log:
        root = Folder(warehouse.spark, folder)
        for matched_files, unmatched_files in _steps(
            root.files(), tables, files_per_step
        ):
            log.add(
                WARNING,
                "skip",
                (
                    {"file": file.file_path}
                    for file in unmatched_files
                    if warn_of_others
                ),
            )
            if matched_files:
                with short_lived_scratch(warehouse.spark):
                    _LoadStep(warehouse, log, root.path, tables, on_error).load(
                        matched_files, file_filter
                    )
    return CsvLoadRun(warehouse, log.run_id, tables)


def posting_control_totals(warehouse: Warehouse) -> DataFrame:
    """Return counts and sums per posting date, for reconciling a load against its source."""
    return (
        warehouse.read(POSTINGS)
        .groupBy("oper_date")
        .agg(
            count(lit(1)).alias("n_postings"),
            count_distinct("id").alias("n_ids"),
            *(
                sum_money(to_money(col(name))).alias(name)
                for name in ("credit_amount", "debet_amount")
            ),
        )
    )


def _steps(
    listing: Iterator[ListedFile], tables: Sequence[TableSpec], batch_size: int
) -> Iterator[tuple[list[ListedFile], list[ListedFile]]]:
    """Yield batches of files that do and don't match ``tables``, with at most ``batch_size`` of each."""
    matched_files, unmatched_files = [], []
    for file in listing:
        (matched_files if match_table_name(file, tables) else unmatched_files).append(
            file
        )
        if batch_size in (len(matched_files), len(unmatched_files)):
            yield matched_files, unmatched_files
            matched_files, unmatched_files = [], []
    yield matched_files, unmatched_files


class _LoadStep:
    """Loads a batch of files from a folder in a single commit. Tables are processed concurrently."""

    def __init__(
        self,
        warehouse: Warehouse,
        log: RunLog,
        folder: str,
        tables: Sequence[TableSpec],
        on_error: OnError,
    ):
        self.warehouse = warehouse
        self.log = log
        self.folder = folder
        self.tables = tables
        self.on_error = on_error
        self.folders = list(
            dict.fromkeys([*warehouse.mark(_CSV_FOLDERS_KEY, []), folder])
        )
        self.folder_no = self.folders.index(folder)
        # Files from the first folder ever loaded are identified by relative path, all others by full path.
        self.source_prefix = f"{folder}/" if self.folder_no else ""
        self.source = concat(lit(self.source_prefix), "file_path")
        self.has_history = bool(warehouse.folders(LOADED_FILES))

    def load(self, files: list[ListedFile], file_filter: Column | None) -> None:
        empty_files = [file for file in files if not file.n_bytes]
        if empty_files:
            self._finish(self._stage_record(self._empty_outcomes(empty_files)), [])
        files = self._new_or_touched([file for file in files if file.n_bytes])
        if not files:
            return
        pending = self._pending(
            CsvFolder.read(self.warehouse.spark, self.folder, files=files), file_filter
        )
        tables = [spec for spec in self.tables if spec.name in dict(pending.layouts)]
        if not tables:
            return
        batches = run_concurrently(
            self.warehouse,
            *(partial(_ValidatedFiles.of, self, pending, spec) for spec in tables),
        )
        applied_df = reduce(
            DataFrame.union,
            (batch.files.where("applied").select("source") for batch in batches),
        )
        active_files_df, replaced_tables = self._earlier_files(applied_df)

        writes = [partial(self._stage_quarantine, batches, applied_df)]
        for batch in batches:
            spec = batch.spec
            if (
                not spec.serial
                or (spec.name, True) in pending.layouts
                or spec.name in replaced_tables
            ):
                writes.append(
                    partial(self._stage_keyed_rows, batch, active_files_df, applied_df)
                )
            if spec.serial and (spec.name, False) in pending.layouts:
                writes.append(partial(self._stage_appended_rows, batch))
        load_records, *changes = run_concurrently(
            self.warehouse,
            lambda: self._stage_record(_summarize_file_outcomes(batches)),
            *writes,
        )
        self._finish(
            load_records,
            [*(batch.rows for batch in batches), *chain.from_iterable(changes)],
        )

    def _new_or_touched(self, files: list[ListedFile]) -> list[ListedFile]:
        """Return new or modified files, skipping those recorded with the same size and modification time."""
        if not self.has_history:
            return files
        listing_df = build_routing_df(
            self.warehouse.spark, files, self.tables
        ).withColumn("source", self.source)
        changed_df = listing_df.join(
            get_latest_file_records(self.warehouse),
            ["source", "n_bytes", "modified_at"],
            "left_anti",
        )
        paths = {row.path for row in changed_df.select("path").collect()}
        return [file for file in files if file.path in paths]

    def _pending(self, csv_folder: CsvFolder, file_filter: Column | None) -> CsvFolder:
        """Return files with new content. Posting files without ids are recognized even if their folder has moved."""
        if file_filter is None and not self.has_history:
            return csv_folder
        is_appended = (
            col("applied")
            & (col("table_name") == POSTINGS.name)
            & ~has_column(POSTINGS.serial)
        )
        known_files_df = get_latest_file_records(self.warehouse).where(
            (col("folder_no") == self.folder_no) | is_appended
        )
        return (
            (csv_folder if file_filter is None else csv_folder.where(file_filter))
            .without(known_files_df)
            .stored()
        )

    def _earlier_files(
        self, applied_df: DataFrame
    ) -> tuple[DataFrame | None, list[str]]:
        """Return the currently active files, if any, and the names of tables with files that this step replaces."""
        if not self.has_history:
            return None, []
        files_df = get_active_files(self.warehouse).join(
            applied_df.withColumn("is_replaced", lit(True)), "source", "left"
        )
        replaced_tables = collect_set(when(col("is_replaced"), col("table_name")))
        return materialize_and_measure(files_df, "files-in-effect", replaced_tables)

    def _stage_keyed_rows(
        self,
        batch: _ValidatedFiles,
        active_files_df: DataFrame | None,
        applied_df: DataFrame,
    ) -> list[Change]:
        keyed_df = batch.accepted().where(isnotnull(batch.spec.key[0]))
        stats = batch.rows.metrics["extent"]
        return list(
            stage_replay(
                self.warehouse,
                batch.spec,
                self.log.run_id,
                keyed_df,
                active_files_df,
                applied_df,
                stats,
            )
        )

    def _stage_appended_rows(self, batch: _ValidatedFiles) -> list[Change]:
        id_col = batch.spec.serial
        appended_df = (
            batch.accepted()
            .where(isnull(id_col))
            .withColumn(id_col, col("seq") + batch.id_offset)
        )
        return [self.warehouse.stage(batch.spec, appended_df, read_at=batch.read_at)]

    def _stage_quarantine(
        self, batches: list[_ValidatedFiles], applied_df: DataFrame
    ) -> list[Change]:
        """Stage invalid rows for quarantine, replacing those previously quarantined from the same files."""
        changes = (
            [stage_delete(self.warehouse, QUARANTINE, applied_df)]
            if self.warehouse.folders(QUARANTINE)
            else []
        )
        if self.on_error == QUARANTINE_ROWS:
            changes.append(
                self.warehouse.stage(QUARANTINE, _union_rejected_rows(batches))
            )
        return changes

    def _empty_outcomes(self, files: list[ListedFile]) -> DataFrame:
        metadata = {"fingerprint": "", "encoding": UTF8, "first_fault": EMPTY_FILE}
        metadata |= {
            "rows_read": 0,
            "rows_rejected": 0,
            "loaded": False,
            "applied": False,
        }
        listing_df = build_routing_df(self.warehouse.spark, files, self.tables)
        listing_df = listing_df.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        return listing_df.unionByName(
            empty_dataframe(self.warehouse.spark, LOADED_FILES.schema),
            allowMissingColumns=True,
        )

    def _stage_record(self, outcomes_df: DataFrame) -> Change:
        metadata = {
            "run_id": self.log.run_id,
            "folder_no": self.folder_no,
            "source": self.source,
            "withdrawn": False,
        }
        records_df = outcomes_df.withColumns(
            {name: lit(value) for name, value in metadata.items()}
        )
        return self.warehouse.stage(LOADED_FILES, records_df, rebalance=False)

    def _finish(self, load_records: Change, changes: list[Change]) -> None:
        self.warehouse.publish(
            load_records, *changes, marks={_CSV_FOLDERS_KEY: self.folders}
        )
        self.log.log_each(
            _build_file_events(self.log, self.warehouse.read_staged(load_records))
        )
        for change in changes:
            if change.spec in self.tables:
                _log_write(self.log, change)


@dataclass(frozen=True)
class _ValidatedFiles:
    """One table's files in a load step, with their typed, validated and staged ``rows``."""

    step: _LoadStep
    spec: TableSpec
    files: DataFrame
    rows: Change
    id_offset: int
    read_at: int

    @classmethod
    def of(
        cls, step: _LoadStep, pending: CsvFolder, spec: TableSpec
    ) -> _ValidatedFiles:
        warehouse = step.warehouse
        run_id = lit(step.log.run_id)
        staged_rows = warehouse.stage(
            DELIVERED_ROWS[spec],
            pending.table_rows(spec, step.source_prefix).withColumns(
                {"run_id": run_id, "load_id": run_id}
            ),
            rebalance=False,
            flawed=collect_set(when(isnotnull("reason"), col("source"))),
            highest_id=F.max(spec.serial or lit(0)),
            n_lines=F.max("seq"),
            extent=batch_stats(spec),
        )
        read_version, id_offset = warehouse.version(), 0
        if spec.serial and (spec.name, False) in pending.layouts:
            max_id = staged_rows.metrics["highest_id"]
            n_ids = staged_rows.metrics["n_lines"] or 0
            id_offset = find_free_id_offset(
                warehouse, spec, warehouse.read_staged(staged_rows), max_id, n_ids
            )

        header_ok = header_checks(spec)["header_ok"]
        is_valid = header_ok & ~step.source.isin(staged_rows.metrics["flawed"])
        is_loaded, is_applied = (
            (header_ok, lit(True))
            if step.on_error == QUARANTINE_ROWS
            else (is_valid, is_valid)
        )
        metadata = {
            "source": step.source,
            "header_ok": header_ok,
            "loaded": is_loaded,
            "applied": is_applied,
        }
        files_df = (
            pending.files().where(col("table_name") == spec.name).withColumns(metadata)
        )
        return cls(
            step,
            spec,
            files_df.withColumn("id_offset", lit(id_offset)),
            staged_rows,
            id_offset,
            read_version,
        )

    def accepted(self) -> DataFrame:
        valid_df = filter_valid_rows(
            self.step.warehouse.read_staged(self.rows)
        ).withColumn("folder_no", lit(self.step.folder_no))
        file_has_errors = col("source").isin(self.rows.metrics["flawed"])
        return (
            valid_df
            if self.step.on_error == QUARANTINE_ROWS
            else valid_df.where(~file_has_errors)
        )

    def rejected(self) -> DataFrame:
        invalid_df = filter_invalid_rows(self.step.warehouse.read_staged(self.rows))
        return invalid_df.withColumn("table_name", lit(self.spec.name)).select(
            *QUARANTINE.columns
        )


def _union_rejected_rows(batches: list[_ValidatedFiles]) -> DataFrame:
    return reduce(DataFrame.union, (batch.rejected() for batch in batches))


def _summarize_file_outcomes(batches: list[_ValidatedFiles]) -> DataFrame:
    """Return each file's load outcome. Files and their invalid rows are unioned and aggregated to avoid a join."""
    error_expr = (
        "concat_ws(':', concat('line_', position), column_name, reason) AS fault"
    )
    errors_df = _union_rejected_rows(batches).selectExpr(
        "source", "position", error_expr
    )
    files_df = reduce(DataFrame.union, (batch.files for batch in batches)).selectExpr(
        "source", "struct(*) AS file"
    )
    agg_exprs = (
        "first(file, true) AS file",
        "count(position) AS n_bad",
        "min_by(fault, position) AS fault",
    )
    grouped_df = (
        files_df.unionByName(errors_df, allowMissingColumns=True)
        .groupBy("source")
        .agg(*map(expr, agg_exprs))
    )
    return grouped_df.select("file.*", "n_bad", "fault").withColumns(
        {
            "rows_read": col("n_rows"),
            "rows_rejected": when(col("loaded"), col("n_bad")).otherwise(col("n_rows")),
            "first_fault": when(col("header_ok"), col("fault")).otherwise(BAD_HEADER),
        }
    )


def _build_file_events(log: RunLog, outcomes_df: DataFrame) -> DataFrame:
    build_event = partial(log.event, table=col("table_name"), file=col("file_path"))
    is_loaded = col("loaded")
    encoding = col("encoding")
    first_error = col("first_fault")
    events = array(
        build_event(INFO, "read", rows=col("rows_read"), rejected=col("rows_rejected")),
        when(encoding != UTF8, build_event(WARNING, "decode", encoding=encoding)),
        when(
            is_loaded & first_error.isNotNull(),
            build_event(WARNING, "quarantine", first=first_error),
        ),
        when(is_loaded, build_event(INFO, "loaded")).otherwise(
            build_event(ERROR, "reject", first=first_error)
        ),
    )
    return outcomes_df.select(inline(array_compact(events)))


def _log_write(log: RunLog, change: Change) -> None:
    table, metrics = change.spec.name, change.metrics
    if INSERTED not in metrics:
        log.info("write", table, appended=metrics["rows"])
        return
    if metrics["repeated_keys"]:
        log.warning(
            "check",
            table,
            repeated_keys=metrics["repeated_keys"],
            most_repeated=metrics["most_repeated"],
        )
    if metrics[DELETED]:
        log.warning("replace", table, deleted=metrics[DELETED])
    log.info(
        "write",
        table,
        **{action: metrics[action] for action in (INSERTED, UPDATED, UNCHANGED)},
    )
