"""Warehouse table schemas: columns, constraints, keys and partitioning.

Table and column names, types and widths match the bank's extracts, including the
spellings ``debet`` and ``reduced_cource``, because input files are matched by name.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
TEXT = StringType()
TEXT_ARRAY = ArrayType(TEXT)
MONEY = DecimalType(23, 8)
# The highest-precision rate type whose product with MONEY is still exact in 38 digits.
RATE = DecimalType(14, 8)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``width`` is the maximum length in characters, and ``default`` is the SQL expression used when
    the column is omitted. ``fold`` is the aggregate function that merges rows with the same key
    in tables that receive streaming increments.
    """

    name: str
    type: DataType
    required: bool = False
    width: int | None = None
    padded: bool = False
    default: str | None = None
    fold: str = "sum"


@dataclass(frozen=True)
class Versioning:
    """The entity key column and inclusive validity date columns of an SCD Type 2 table."""

    entity: str
    start: str = "data_actual_date"
    end: str = "data_actual_end_date"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. ``day_column`` is the partition column, and ``serial`` is the generated ID column."""

    layer: str
    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    day_column: str | None = None
    serial: str | None = None
    versioning: Versioning | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_fields(self) -> list[Field]:
        """The fields that are not part of the key."""
        return [field for field in self.fields if field.name not in self.key]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _make_nullable(fields: Iterable[Field]) -> list[Field]:
    return [replace(field, required=False) for field in fields]


POSTINGS = TableSpec(
    "ds",
    "ft_posting_f",
    (
        Field("id", BIGINT, required=True),
        Field("oper_date", DATE, required=True),
        Field("credit_account_rk", BIGINT, required=True),
        Field("debet_account_rk", BIGINT, required=True),
        Field("credit_amount", DOUBLE),
        Field("debet_amount", DOUBLE),
    ),
    key=("id",),
    day_column="oper_date",
    serial="id",
)

BALANCES = TableSpec(
    "ds",
    "ft_balance_f",
    (
        Field("on_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("currency_rk", BIGINT),
        Field("balance_out", DOUBLE),
    ),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

ACCOUNTS = TableSpec(
    "ds",
    "md_account_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE, required=True),
        Field("account_rk", BIGINT, required=True),
        Field("account_number", TEXT, required=True, width=20),
        Field("char_type", TEXT, required=True, width=1),
        Field("currency_rk", BIGINT, required=True),
        Field("currency_code", TEXT, required=True, width=3),
    ),
    key=("data_actual_date", "account_rk"),
    versioning=Versioning("account_rk"),
)

CURRENCIES = TableSpec(
    "ds",
    "md_currency_d",
    (
        Field("currency_rk", BIGINT, required=True),
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_code", TEXT, width=3),
        Field("code_iso_char", TEXT, width=3),
    ),
    key=("currency_rk", "data_actual_date"),
    versioning=Versioning("currency_rk"),
)

RATES = TableSpec(
    "ds",
    "md_exchange_rate_d",
    (
        Field("data_actual_date", DATE, required=True),
        Field("data_actual_end_date", DATE),
        Field("currency_rk", BIGINT, required=True),
        Field("reduced_cource", DOUBLE),
        Field("code_iso_num", TEXT, width=3),
    ),
    key=("data_actual_date", "currency_rk"),
    versioning=Versioning("currency_rk"),
)

CHART = TableSpec(
    "ds",
    "md_ledger_account_s",
    (
        Field("chapter", TEXT, width=1),
        Field("chapter_name", TEXT, width=16),
        Field("section_number", INT),
        Field("section_name", TEXT, width=22),
        Field("subsection_name", TEXT, width=21),
        Field("ledger1_account", INT),
        Field("ledger1_account_name", TEXT, width=47),
        Field("ledger_account", BIGINT, required=True),
        Field("ledger_account_name", TEXT, width=153),
        Field("characteristic", TEXT, width=1),
        Field("is_resident", INT),
        Field("is_reserve", INT),
        Field("is_reserved", INT),
        Field("is_loan", INT),
        Field("is_reserved_assets", INT),
        Field("is_overdue", INT),
        Field("is_interest", INT),
        Field("pair_account", TEXT, width=5),
        Field("start_date", DATE, required=True),
        Field("end_date", DATE),
        Field("is_rub_only", INT),
        Field("min_term", TEXT, width=1),
        Field("min_term_measure", TEXT, width=1),
        Field("max_term", TEXT, width=1),
        Field("max_term_measure", TEXT, width=1),
        Field("ledger_acc_full_name_translit", TEXT, width=1),
        Field("is_revaluation", TEXT, width=1),
        Field("is_correct", TEXT, width=1),
    ),
    key=("ledger_account", "start_date"),
    versioning=Versioning("ledger_account", "start_date", "end_date"),
)

TURNOVER_MEASURES = (
    "credit_amount",
    "credit_amount_rub",
    "debet_amount",
    "debet_amount_rub",
)
BALANCE_MEASURES = ("balance_out", "balance_out_rub")
_ACCOUNT_DAY_FIELDS = (
    Field("on_date", DATE, required=True),
    Field("account_rk", BIGINT, required=True),
)

TURNOVER_MART = TableSpec(
    "dm",
    "dm_account_turnover_f",
    (*_ACCOUNT_DAY_FIELDS, *(Field(name, MONEY) for name in TURNOVER_MEASURES)),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

BALANCE_MART = TableSpec(
    "dm",
    "dm_account_balance_f",
    (*_ACCOUNT_DAY_FIELDS, *(Field(name, MONEY) for name in BALANCE_MEASURES)),
    key=("on_date", "account_rk"),
    day_column="on_date",
)

# Form 101 reports each figure for rouble accounts, for foreign-currency accounts and in total.
F101_FIGURES = ("balance_in", "turn_deb", "turn_cre", "balance_out")
F101_MEASURES = tuple(
    f"{figure}_{suffix}"
    for figure in F101_FIGURES
    for suffix in ("rub", "val", "total")
)

F101 = TableSpec(
    "dm",
    "dm_f101_round_f",
    (
        Field("from_date", DATE, required=True),
        Field("to_date", DATE, required=True),
        Field("chapter", TEXT, required=True, width=1),
        Field("ledger_account", TEXT, required=True, width=5, padded=True),
        Field("characteristic", TEXT, required=True, width=1),
        *(Field(name, MONEY, default="0") for name in F101_MEASURES),
    ),
    key=("from_date", "to_date", "ledger_account"),
)

ETL_LOG = TableSpec(
    "logs",
    "etl_log",
    (
        Field("id", BIGINT, required=True),
        Field("log_time", TIME, default="convert_timezone('UTC', localtimestamp())"),
        Field("severity", TEXT),
        Field("message", TEXT),
    ),
    key=("id",),
    serial="id",
)

DETAIL_TABLES = (POSTINGS, BALANCES, ACCOUNTS, CURRENCIES, RATES, CHART)
CORE_TABLES = (*DETAIL_TABLES, TURNOVER_MART, BALANCE_MART, F101, ETL_LOG)

# Materialized view of the report for downstream consumers.
F101_VIEW = TableSpec("dm", "mv_101_report", F101.fields, F101.key)

# Computed report rows that violate the report table's constraints.
F101_REJECTED_ROWS = TableSpec(
    "logs",
    "f101_rejects",
    (*_make_nullable(F101.fields), Field("reason", TEXT)),
    key=(*F101.key, "characteristic"),
)

# Input rows that could not be loaded. A row is identified by file path and line number, or by
# feed name and sequence number.
QUARANTINE = TableSpec(
    "logs",
    "quarantine",
    (
        Field("table_name", TEXT, required=True),
        Field("source", TEXT, required=True),
        Field("position", BIGINT, required=True),
        Field("line", TEXT, required=True),
        Field("reason", TEXT, required=True),
        Field("column_name", TEXT),
    ),
    key=("table_name", "source", "position", "line"),
)

# Audit log of file load attempts, their outcomes and rollbacks. ``file_path`` is relative to the
# input folder, and folders are numbered in order of first load. ``source`` identifies the file
# in other tables. ``applied`` indicates that its valid rows were loaded, and ``id_offset`` maps
# ``seq`` to a generated ID for postings that arrived without one.
LOADED_FILES = TableSpec(
    "logs",
    "loaded_files",
    (
        Field("run_id", BIGINT, required=True),
        Field("file_path", TEXT, required=True),
        Field("n_bytes", BIGINT, required=True),
        Field("modified_at", TimestampType(), required=True),
        Field("fingerprint", TEXT, required=True),
        Field("table_name", TEXT, required=True),
        Field("encoding", TEXT, required=True),
        Field("rows_read", BIGINT, required=True),
        Field("rows_rejected", BIGINT, required=True),
        Field("loaded", BOOLEAN, required=True),
        Field("applied", BOOLEAN, required=True),
        Field("withdrawn", BOOLEAN, required=True),
        Field("folder_no", INT, required=True),
        Field("source", TEXT, required=True),
        Field("header", TEXT_ARRAY),
        Field("id_offset", BIGINT),
        Field("first_fault", TEXT),
    ),
    key=("run_id", "file_path"),
)

# Every row ingested from a file, after casting and validation. ``load_id`` is the run that loaded the
# file, and ``run_id`` is the run that wrote the row, which is a later run for repaired rows.
DELIVERED_ROWS = {
    spec: TableSpec(
        "logs",
        f"{spec.name}_delivered",
        (
            *(Field(name, BIGINT) for name in ("run_id", "load_id", "position", "seq")),
            *(
                Field(name, TEXT)
                for name in ("source", "line", "reason", "column_name")
            ),
            Field("omitted", TEXT_ARRAY),
            *_make_nullable(spec.fields),
        ),
        key=("run_id", "source", "position"),
    )
    for spec in DETAIL_TABLES
}

# Change log for the keys affected by each run's files, with the previous values in ``stored``. If those
# did not come from files, ``is_base`` marks them as the baseline to restore when the files are rolled back.
ROW_CHANGES = {
    spec: TableSpec(
        "logs",
        f"{spec.name}_changes",
        (
            Field("run_id", BIGINT),
            Field("action", TEXT),
            *_make_nullable(spec.fields),
            Field(
                "stored",
                StructType(
                    [StructField(field.name, field.type) for field in spec.value_fields]
                ),
            ),
            Field("is_base", BOOLEAN),
        ),
        key=("run_id", *spec.key),
    )
    for spec in DETAIL_TABLES
}

# Feed rows are partitioned by arrival date. A duplicate has the same arrival date as the original.
ARRIVAL_FIELDS = (
    Field("received_on", DATE),
    Field("received_at", TIME),
    Field("seq", BIGINT),
)

# Feed rows already loaded as postings, tracked to keep ingestion idempotent.
ACCEPTED_POSTINGS = TableSpec(
    "ds",
    "accepted_postings",
    (*ARRIVAL_FIELDS, *_make_nullable(POSTINGS.value_fields)),
    key=("seq",),
    day_column="received_on",
)

ALL_TABLES = (
    *(
        *CORE_TABLES,
        F101_VIEW,
        F101_REJECTED_ROWS,
        QUARANTINE,
        LOADED_FILES,
        ACCEPTED_POSTINGS,
    ),
    *(*DELIVERED_ROWS.values(), *ROW_CHANGES.values()),
)


@dataclass(frozen=True)
class Feed:
    """A feed of raw string rows for ``target``, each with a sender-assigned sequence number and arrival timestamp."""

    name: str
    target: TableSpec

    @property
    def text_columns(self) -> list[str]:
        return [name for name in self.target.columns if name != self.target.serial]

    @property
    def schema(self) -> StructType:
        metadata_fields = [StructField("seq", BIGINT), StructField("received_at", TIME)]
        return StructType(
            metadata_fields + [StructField(name, TEXT) for name in self.text_columns]
        )


POSTING_FEED = Feed("posting_feed", POSTINGS)
BALANCE_FEED = Feed("balance_feed", BALANCES)
ACCOUNT_FEED = Feed("account_feed", ACCOUNTS)
FEEDS = (ACCOUNT_FEED, BALANCE_FEED, POSTING_FEED)
