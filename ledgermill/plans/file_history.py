"""Track the changes that loaded files make to the detail tables, and replay them when the files change.

A table holds the result of applying its files in order: by when each folder was first loaded, then
by path, then by line. This invariant must hold when a file arrives late, is repaired or is
withdrawn. Every delivered row is therefore retained, along with each key's *base*: its row before
any file modified it. When the files change, only the affected keys are replayed.

If a key's stored row differs from the result of its files, another job has since modified it. That
row becomes the key's new base, and earlier files are ignored for that key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    isnotnull,
    lag,
    lit,
    shiftright,
)

from ledgermill.errors import CheckFailed
from ledgermill.operators.merge import (
    STORED,
    UNCHANGED,
    compute_changed_rows,
    latest_per_key,
)
from ledgermill.operators.validation import OMITTED, filter_valid_rows
from ledgermill.plans.writes import (
    read_candidate_matches,
    stage_changed_rows,
    upsert_stats,
)
from ledgermill.schemas import (
    DELIVERED_ROWS,
    LOADED_FILES,
    TEXT_ARRAY,
    ROW_CHANGES,
    TableSpec,
)
from ledgermill.sources.scratch import materialize
from ledgermill.sources.warehouse import Change, Warehouse

# Start of the generated id range for postings from files without ids. It is set high to avoid
# collisions with ids that a source system delivers later.
FIRST_GENERATED_ID = 1 << 50
_ID_BLOCK_BITS = 44
_MAX_ID = (1 << 63) - 1


def get_latest_file_records(warehouse: Warehouse) -> DataFrame:
    """Return the latest applied or withdrawn file record for each ``source``."""
    return latest_per_key(
        warehouse.read(LOADED_FILES).where("applied OR withdrawn"),
        ["source"],
        ["run_id"],
    )


def get_active_files(warehouse: Warehouse) -> DataFrame:
    """Return the files currently applied to the tables, with the run that loaded each as ``load_id``."""
    return (
        get_latest_file_records(warehouse)
        .where("applied")
        .withColumnRenamed("run_id", "load_id")
    )


def get_active_rows(
    warehouse: Warehouse, spec: TableSpec, files: DataFrame
) -> DataFrame:
    """Return the valid rows loaded into a table from ``files``, each with its key and ``folder_no``."""
    loads_df = files.where(col("table_name") == spec.name).select(
        "source", "load_id", "folder_no", "id_offset"
    )
    active_df = filter_valid_rows(warehouse.read(DELIVERED_ROWS[spec])).join(
        loads_df, ["source", "load_id"]
    )
    if spec.serial:
        active_df = active_df.withColumn(
            spec.serial, coalesce(spec.serial, col("seq") + col("id_offset"))
        )
    return active_df


def find_free_id_offset(
    warehouse: Warehouse,
    spec: TableSpec,
    incoming_df: DataFrame,
    max_incoming_id: int | None,
    n_ids: int,
) -> int:
    """Return an offset followed by ``n_ids`` consecutive ids unused by both the table and ``incoming_df``."""
    offset = max(warehouse.last_id(spec), max_incoming_id or 0, FIRST_GENERATED_ID)
    if offset + n_ids <= _MAX_ID:
        return offset
    ids_df = (
        warehouse.read(spec)
        .select(spec.serial)
        .union(incoming_df.select(spec.serial))
        .toDF("id")
    )
    id_blocks = ids_df.where(col("id") > FIRST_GENERATED_ID).groupBy(
        shiftright("id", _ID_BLOCK_BITS).alias("block")
    )
    prev_last_id = lag("last_id", default=FIRST_GENERATED_ID).over(
        Window.orderBy("block")
    )
    gaps_df = id_blocks.agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    ).withColumn("offset", prev_last_id)
    offset = (
        gaps_df.where(col("first_id") - col("offset") > n_ids)
        .agg(F.min("offset"))
        .first()[0]
    )
    if offset is None:
        raise CheckFailed(f"{spec.name} has no {n_ids} free ids in a row")
    return offset


def stage_replay(
    warehouse: Warehouse,
    spec: TableSpec,
    run_id: int,
    added_df: DataFrame,
    files: DataFrame | None,
    removed_sources_df: DataFrame | None = None,
    stats: Row | None = None,
) -> tuple[Change, Change]:
    """Replay the keys affected by added rows and removed sources, and stage the table and its change log.

    ``added_df`` holds keyed rows with ``folder_no``, ``source`` and ``position``. ``files`` holds the currently
    active files, or is None if there are none. ``stats`` is the ``batch_stats`` of ``added_df``, if known.
    """
    read_version = warehouse.version()
    key_cols = list(spec.key)
    batch_df = _steps(added_df, spec, is_new=True)
    if files is None:
        stored_df = read_candidate_matches(warehouse, spec, batch_df, stats)
        n_rows = stats.n_rows if stats else None
    else:
        active_df = get_active_rows(warehouse, spec, files)
        keys_df = added_df.select(*key_cols)
        n_rows = None
        if removed_sources_df is not None:
            keys_df = keys_df.union(
                active_df.join(removed_sources_df, "source", "left_semi").select(
                    *key_cols
                )
            )
        keys_df = materialize(keys_df.distinct(), "replayed-keys")
        stored_df = materialize(
            read_candidate_matches(warehouse, spec, keys_df).join(
                keys_df, key_cols, "left_semi"
            ),
            "replayed-rows",
        )
        history_df = materialize(
            _get_key_history(warehouse, spec, active_df, keys_df), "replayed-history"
        )
        replayed_df = compute_changed_rows(
            stored_df, history_df, spec, "place", remains=bool_or("has_row")
        )
        history_df = history_df.join(
            replayed_df.where(col("action") == UNCHANGED), key_cols, "left_semi"
        )
        batch_df = batch_df.unionByName(
            history_df
            if removed_sources_df is None
            else history_df.join(removed_sources_df, "source", "left_anti")
        )

    agg_exprs = {
        "n_delivered": count_if("is_new"),
        "remains": bool_or("has_row"),
        "is_base": bool_and("is_new"),
    }
    changed_df = compute_changed_rows(
        stored_df, batch_df, spec, "place", n_rows, **agg_exprs
    ).withColumn("run_id", lit(run_id))
    staged_log = warehouse.stage(
        ROW_CHANGES[spec], changed_df, rebalance=False, facts=upsert_stats(spec)
    )
    return (
        stage_changed_rows(
            warehouse,
            spec,
            warehouse.read_staged(staged_log),
            staged_log.metrics["facts"],
            read_version,
        ),
        staged_log,
    )


def _get_key_history(
    warehouse: Warehouse, spec: TableSpec, active_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return each key's replay steps: its base row (or a placeholder if it had none), then its file rows."""
    key_cols = list(spec.key)
    bases_df = (
        warehouse.read(ROW_CHANGES[spec])
        .where("is_base")
        .join(keys_df, key_cols, "left_semi")
    )
    latest_df = latest_per_key(
        bases_df.selectExpr(*key_cols, STORED, "run_id AS base_run"),
        key_cols,
        ["base_run"],
    )
    bases_df = keys_df.join(latest_df, key_cols, "left")
    since_base_df = active_df.join(bases_df.drop(STORED), key_cols).where(
        "base_run IS NULL OR run_id >= base_run"
    )
    base_sort_cols = {
        "folder_no": lit(-1),
        "source": lit(""),
        "position": lit(0).cast("long"),
    }
    initial_df = bases_df.select(
        *key_cols, f"{STORED}.*", isnotnull(STORED).alias("has_row")
    )
    initial_df = initial_df.withColumns(
        {**base_sort_cols, OMITTED: array().cast(TEXT_ARRAY)}
    )
    return _steps(initial_df, spec, is_new=False).unionByName(
        _steps(since_base_df, spec, is_new=False)
    )


def _steps(df: DataFrame, spec: TableSpec, is_new: bool) -> DataFrame:
    has_row_expr = "has_row" if "has_row" in df.columns else "true AS has_row"
    sort_key_expr = "struct(folder_no, source, position) AS place"
    return df.selectExpr(
        *spec.columns,
        OMITTED,
        "source",
        sort_key_expr,
        has_row_expr,
        f"{is_new} AS is_new",
    )
