"""Pre-load inspection of CSV files. These reports take a CSV folder rather than a data source path."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    lit,
    posexplode,
    struct,
    when,
)

from ledgermill.operators import inference
from ledgermill.operators.validation import OMITTED
from ledgermill.plans.writes import stage_quarantine
from ledgermill.schemas import DETAIL_TABLES, TableSpec
from ledgermill.sources.csv_files import SEPARATOR, CsvFolder, header_checks
from ledgermill.sources.warehouse import Warehouse

_COLUMN_KEY = ("file_path", "field_no", "column_name")


def route_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each CSV file's target table, encoding, data row count and header validation results."""

    def validate_header(spec: TableSpec) -> Column:
        checks = header_checks(spec)
        result = struct(
            lit(spec.name).alias("table_name"),
            array_join(checks[OMITTED], SEPARATOR).alias("omitted_columns"),
            array_join(checks["unknown"], SEPARATOR).alias("unknown_columns"),
            checks["header_ok"].alias("header_ok"),
        )
        return when(col("table_name") == spec.name, result)

    files = (
        CsvFolder.read(spark, folder)
        .files()
        .withColumn("fit", coalesce(*map(validate_header, DETAIL_TABLES)))
    )
    validation_columns = ("fit.omitted_columns", "fit.unknown_columns", "fit.header_ok")
    return files.select(
        "file_path", "fit.table_name", "encoding", "n_rows", *validation_columns
    )


def scan_csv_files(
    spark: SparkSession, folder: str, quarantine_in: Warehouse | None = None
) -> DataFrame:
    """Return every field of every CSV file as a raw string, one row per field.

    Malformed rows, whose field count differs from the header's, are excluded. If ``quarantine_in``
    is given, they are written to that warehouse's quarantine table.
    """
    csv_folder = CsvFolder.read(spark, folder)
    if quarantine_in:
        quarantine_in.publish(stage_quarantine(quarantine_in, csv_folder.torn_rows()))
    return csv_folder.fields()


def csv_column_types(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the type of each column of each CSV file from all of its values."""
    csv_folder = CsvFolder.read(spark, folder)
    headers = csv_folder.files().select(
        "file_path", posexplode("header").alias("index", "column_name")
    )
    columns = headers.withColumn("field_no", col("index") + 1).select(*_COLUMN_KEY)
    inferred = columns.join(
        inference.infer_column_types(csv_folder.fields(), _COLUMN_KEY[:2]),
        list(_COLUMN_KEY[:2]),
        "left",
    )
    return inferred.fillna({"n_values": 0, "n_nulls": 0, "inferred_type": "string"})


def csv_date_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the columns of each CSV file that contain only dates, with their formats and date range."""
    return inference.detect_date_columns(
        CsvFolder.read(spark, folder).fields(), _COLUMN_KEY
    )
