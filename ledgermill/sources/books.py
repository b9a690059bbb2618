"""Read access to a bank's ledger data, stored in either a warehouse or a folder of Parquet extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgermill.schemas import Feed, TableSpec
from ledgermill.sources.filesystem import Folder
from ledgermill.sources.warehouse import CATALOG_FOLDER, Days, Warehouse, on_days


class Extract:
    """A read-only folder that stores each table or feed as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = Folder(spark, folder)

    def path(self, table: TableSpec | Feed) -> str:
        return f"{self.folder.path}/{table.name}.parquet"

    def has(self, table: TableSpec | Feed) -> bool:
        return self.folder.has(f"{table.name}.parquet")

    def read(self, table: TableSpec | Feed, days: Days | None = None) -> DataFrame:
        """Read a table, optionally filtered to ``days``."""
        df = self.spark.read.schema(table.schema).parquet(self.path(table))
        return df if days is None else df.where(on_days(col(table.day_column), days))


DataSource = Warehouse | Extract


def open_data_source(spark: SparkSession, path: str) -> DataSource:
    """Open ``path`` as a warehouse if it contains a catalog, and as a folder of extracts otherwise."""
    return (
        Warehouse(spark, path)
        if Folder(spark, path).has(CATALOG_FOLDER)
        else Extract(spark, path)
    )
