"""Deduplicate, upsert and append incoming batches into target tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, first, isnull, lit, max_by, struct, when

from ledgermill.operators.ordering import running_count, running_totals
from ledgermill.operators.skew import select_join_keys
from ledgermill.operators.validation import OMITTED
from ledgermill.schemas import TableSpec

INSERTED, UPDATED, UNCHANGED, KEPT = ACTIONS = (
    "inserted",
    "updated",
    "unchanged",
    "kept",
)
DELETED = "deleted"
STORED = "stored"


def latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate ``rows``, keeping the latest row for each key by ``order``.

    Uses an aggregate rather than a window, so each task reduces a hot key to one row
    before the shuffle.
    """
    value_columns = [name for name in rows.columns if name not in key]
    latest = rows.groupBy(*key).agg(
        max_by(struct(*value_columns), struct(*order)).alias("_latest")
    )
    return latest.select(*key, "_latest.*").select(*rows.columns)


def compute_changed_rows(
    target: DataFrame,
    batch: DataFrame,
    spec: TableSpec,
    order: str = "seq",
    n_rows: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Return the merged row for each key in ``batch``, as if its rows were applied to ``target`` in ``order``.

    A batch row overwrites the columns it provides, even with nulls. Columns missing from ``batch`` or
    listed in a row's ``omitted`` keep their value, or get their default for a new key. The result adds
    ``action``, ``n_delivered`` (the key's row count in the batch) and ``stored`` (a struct of the non-key
    columns of the existing row in ``target``). Only matching target rows are grouped with the batch.

    ``aggregates`` over each key's batch rows are also added. If one named ``remains`` is false, the key is deleted.
    ``n_rows`` is an optional upper bound on the batch's row count and only affects the query plan.
    """
    key = list(spec.key)
    value_columns = (name for name in target.columns if name not in key)
    matched = target.join(select_join_keys(batch, key, n_rows), key, "left_semi")
    matched = matched.select(*key, struct(*value_columns).alias(STORED))

    value_exprs, latest_exprs = {}, []
    for field in spec.value_fields:
        name = field.name
        default = f"CAST({field.default or 'NULL'} AS {field.type.simpleString()})"
        value_exprs[name] = f"if({STORED} IS NULL, {default}, {STORED}.{name})"
        if name in batch.columns:
            sort_key = (
                f"if(array_contains({OMITTED}, '{name}'), NULL, {order})"
                if OMITTED in batch.columns
                else order
            )
            latest_exprs += [
                f"max_by({name}, {sort_key}) AS _new_{name}",
                f"count({sort_key}) > 0 AS _has_{name}",
            ]
            value_exprs[name] = f"if(_has_{name}, _new_{name}, {value_exprs[name]})"
    aggregates = {"n_delivered": count(order), "remains": lit(True), **aggregates}
    grouped = (
        batch.unionByName(matched, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            first(STORED, ignorenulls=True).alias(STORED),
            *map(F.expr, latest_exprs),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    merged = grouped.selectExpr(
        *key,
        *(f"{expr} AS {name}" for name, expr in value_exprs.items()),
        STORED,
        *aggregates,
    )
    is_unchanged = F.expr(
        " AND ".join(f"{name} <=> {STORED}.{name}" for name in value_exprs)
    )
    action = (
        when(isnull(STORED), when(col("remains"), INSERTED).otherwise(UNCHANGED))
        .when(~col("remains"), DELETED)
        .when(is_unchanged, UNCHANGED)
        .otherwise(UPDATED)
    )
    return merged.select(
        *spec.columns, action.alias("action"), STORED, *aggregates
    ).drop("remains")


def with_unchanged_rows(
    changed: DataFrame,
    target: DataFrame,
    spec: TableSpec,
    batch: DataFrame | None = None,
) -> DataFrame:
    """Union the output of :func:`compute_changed_rows` with the remaining ``target`` rows, marked as ``kept``.

    If ``changed`` is not materialized, pass its source ``batch`` to avoid computing it twice.
    """
    keys = changed if batch is None else select_join_keys(batch, spec.key)
    unmatched = target.join(keys, list(spec.key), "left_anti").withColumn(
        "action", lit(KEPT)
    )
    return changed.drop(STORED).unionByName(
        unmatched.select(*spec.columns, "action"), allowMissingColumns=True
    )


def upsert_by_key(
    target: DataFrame, batch: DataFrame, spec: TableSpec, order: str = "seq"
) -> DataFrame:
    """Upsert ``batch`` into ``target`` using :func:`compute_changed_rows`, adding ``action`` and ``n_delivered``.

    The target is joined only to the batch's keys, so it is not shuffled as long as they can be broadcast.
    """
    return with_unchanged_rows(
        compute_changed_rows(target, batch, spec, order), target, spec, batch
    )


def assign_ids(
    batch: DataFrame, order: Sequence[str], last_id: int, id_column: str = "id"
) -> DataFrame:
    """Assign consecutive ids to ``batch`` in ``order``, starting at ``last_id + 1``."""
    numbered = running_totals(batch, order, {id_column: running_count()})
    return numbered.withColumn(id_column, col(id_column) + last_id)


def append_with_ids(
    target: DataFrame, batch: DataFrame, order: Sequence[str], id_column: str = "id"
) -> DataFrame:
    """Append ``batch`` to ``target`` without deduplicating, assigning ids after the target's maximum id."""
    last_id = target.agg(F.max(id_column)).first()[0] or 0
    return target.unionByName(
        assign_ids(batch, order, last_id, id_column).select(*target.columns)
    )
