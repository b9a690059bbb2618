"""Load CSV files that have no declared table, inferring table names and schemas from the files."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count,
    inline,
    isnotnull,
    lit,
    posexplode,
    size,
    struct,
    trim,
    when,
)
from pyspark.sql.types import DataType, StructField, StructType

from ledgermill.errors import CheckFailed
from ledgermill.functions import parse_date
from ledgermill.operators.inference import infer_column_types
from ledgermill.plans.writes import run_concurrently, stage_quarantine
from ledgermill.schemas import BIGINT, DATE, DOUBLE, TEXT, Field, TableSpec
from ledgermill.sources.csv_files import BAD_HEADER, UTF8, CsvFolder, is_csv, rejected
from ledgermill.sources.etl_log import ERROR, INFO, WARNING, RunLog
from ledgermill.sources.filesystem import Folder
from ledgermill.sources.scratch import empty_dataframe, short_lived_scratch
from ledgermill.sources.warehouse import ALL_ROWS, Change, Warehouse

# Limit on the total number of columns per load, since their names and types are collected to the driver.
MAX_COLUMNS = 50_000
_INFERRED_TABLES_KEY = "inferred_tables"
_TYPES_BY_NAME = {
    data_type.simpleString(): data_type for data_type in (BIGINT, DOUBLE, DATE, TEXT)
}


def load_inferred_tables(warehouse: Warehouse, folder: str) -> None:
    """Load the CSV files under ``folder`` into one table per file name, overwriting existing contents.

    Each table has the union of its files' columns, inferred as bigint, double, date or string from
    all values. Omitted columns and empty or blank values become null. Files with an empty or
    duplicate column name, and rows with the wrong number of fields, are quarantined.
    Declared tables with the same names are not affected.
    """
    with RunLog(
        warehouse, _INFERRED_TABLES_KEY, folder=folder
    ) as log, short_lived_scratch(warehouse.spark):
        all_files = list(Folder(warehouse.spark, folder).files())
        log.add(
            WARNING,
            "skip",
            (
                {"file": file.file_path}
                for file in all_files
                if not (is_csv(file) and file.n_bytes)
            ),
        )
        files = CsvFolder.read(warehouse.spark, folder, files=filter(is_csv, all_files))
        has_valid_header = size(array_except("header", array(lit("")))) == size(
            "header"
        )
        valid_files = files.where(has_valid_header)
        log.log_each(_build_file_events(log, files.files(), has_valid_header))

        schemas = _infer_table_schemas(valid_files)
        log.add(
            INFO,
            "infer",
            (
                {"of": name, "types": ",".join(dict(schema).values())}
                for name, schema in schemas.items()
            ),
        )
        invalid_df = valid_files.torn_rows().union(
            rejected(files.where(~has_valid_header).rows(), BAD_HEADER)
        )
        write_tasks = (
            partial(_stage_table, warehouse, valid_files, name, schema)
            for name, schema in schemas.items()
        )
        staged_rejects, *staged_tables = run_concurrently(
            warehouse, partial(stage_quarantine, warehouse, invalid_df), *write_tasks
        )
        warehouse.publish(
            staged_rejects,
            *staged_tables,
            marks={
                _INFERRED_TABLES_KEY: warehouse.mark(_INFERRED_TABLES_KEY, {}) | schemas
            },
        )
        log.warn_of(rejected=staged_rejects.metrics["rows"])
        log.add(
            INFO,
            "write",
            (
                {"of": name, "rows": table.metrics["rows"]}
                for name, table in zip(schemas, staged_tables)
            ),
        )


def inferred_tables(warehouse: Warehouse) -> dict[str, TableSpec]:
    """Return the specs of the inferred tables, keyed by file name. Each table is stored as ``csv_<name>``."""
    return {
        name: _build_table_spec(name, layout)
        for name, layout in warehouse.mark(_INFERRED_TABLES_KEY, {}).items()
    }


def profile_inferred_tables(warehouse: Warehouse) -> DataFrame:
    """Profile each column of the inferred tables: its type, exact counts, and whether it is a candidate key."""
    group_cols = ["table_name", "column_name", "column_type"]
    empty_df = empty_dataframe(
        warehouse.spark,
        StructType([StructField(name, TEXT) for name in [*group_cols, "value"]]),
    )
    tables = inferred_tables(warehouse).items()
    unpivoted_df = reduce(
        DataFrame.union,
        (_unpivot_table(warehouse, name, spec) for name, spec in tables),
        empty_df,
    )
    n_rows = F.sum("count") - 1
    n_distinct = count("value")
    counts_by_column = (
        unpivoted_df.groupBy(*group_cols, "value").count().groupBy(*group_cols)
    )
    return counts_by_column.agg(
        n_rows.alias("n_rows"),
        F.sum(when(isnotnull("value"), col("count")).otherwise(0)).alias("n_values"),
        n_distinct.alias("n_distinct"),
        ((n_distinct == n_rows) & (n_distinct > 0)).alias("is_unique_key"),
    )


def _unpivot_table(warehouse: Warehouse, name: str, spec: TableSpec) -> DataFrame:
    """Unpivot a table to one string value per row, adding an all-null row so an empty table's columns still appear."""
    null_row_df = warehouse.spark.sql("SELECT 1").select(
        *(lit(None).cast(field.type) for field in spec.fields)
    )
    df = (
        warehouse.read(spec)
        .union(null_row_df)
        .toDF(*(f"c{index}" for index in range(len(spec.fields))))
    )

    def build_cell_struct(value: Column, field: Field) -> Column:
        # Adding zero normalizes -0.0 to 0.0.
        text = (value + 0.0 if field.type == DOUBLE else value).cast(TEXT)
        return struct(
            lit(name),
            lit(field.name),
            lit(field.type.simpleString()),
            text.alias("value"),
        )

    return df.select(
        inline(
            array(
                *(
                    build_cell_struct(df[index], field)
                    for index, field in enumerate(spec.fields)
                )
            )
        )
    )


def _build_table_spec(name: str, layout: Sequence[Sequence[str]]) -> TableSpec:
    return TableSpec(
        "inferred",
        f"csv_{name}",
        tuple(Field(column, _TYPES_BY_NAME[type_name]) for column, type_name in layout),
        key=(),
    )


def _infer_table_schemas(files: CsvFolder) -> dict[str, list[tuple[str, str]]]:
    """Infer each table's column names and types, ordered by first appearance in its files."""
    key_cols = ["table_name", "column_name"]
    headers_df = files.files().select(
        "table_name", "file_path", posexplode("header").alias("place", "column_name")
    )
    columns_df = headers_df.groupBy(*key_cols).agg(
        F.min(struct("file_path", "place")).alias("first_seen")
    )
    types_df = infer_column_types(files.fields("table_name"), key_cols)
    typed_columns = (
        columns_df.join(types_df, key_cols, "left")
        .orderBy("first_seen")
        .take(MAX_COLUMNS + 1)
    )
    if len(typed_columns) > MAX_COLUMNS:
        raise CheckFailed(
            f"the files name more than {MAX_COLUMNS} columns; load their subfolders one by one"
        )
    schemas = defaultdict(list)
    for row in typed_columns:
        schemas[row.table_name].append((row.column_name, row.inferred_type or "string"))
    return dict(schemas)


def _stage_table(
    warehouse: Warehouse, files: CsvFolder, name: str, layout: list[tuple[str, str]]
) -> Change:
    spec = _build_table_spec(name, layout)
    field_count_matches = size("fields") == size("header")
    raw_df = files.where(col("table_name") == name).text_rows(
        spec.columns, [field_count_matches]
    )
    raw_df = raw_df.toDF(
        "is_whole", *(f"c{index}" for index in range(len(layout)))
    ).where("is_whole")
    cast_exprs = (
        _cast_text(col(f"c{index}"), field.type).alias(field.name)
        for index, field in enumerate(spec.fields)
    )
    return warehouse.stage(spec, raw_df.select(*cast_exprs), ALL_ROWS)


def _cast_text(text: Column, data_type: DataType) -> Column:
    value = (
        parse_date(text)
        if data_type == DATE
        else text if data_type == TEXT else trim(text).cast(data_type)
    )
    return when(trim(text) != "", value)


def _build_file_events(
    log: RunLog, files: DataFrame, has_valid_header: Column
) -> DataFrame:
    build_event = partial(log.event, file=col("file_path"))
    encoding = col("encoding")
    read_event = build_event(INFO, "read", rows=col("n_rows"))
    reject_event = build_event(ERROR, "reject", first=lit(BAD_HEADER))
    decode_event = build_event(WARNING, "decode", encoding=encoding)
    events = array(
        when(has_valid_header, read_event).otherwise(reject_event),
        when(encoding != UTF8, decode_event),
    )
    return files.select(inline(array_compact(events)))
