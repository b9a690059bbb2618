"""Read and write folders of delimited files, where each file has its own header and encoding.

File format: the first line is the header, every separator ends a field, quotes are ordinary
characters and empty lines are skipped. A file is decoded as UTF-8 if it is entirely valid UTF-8, and
as ISO-8859-1 otherwise. A byte order mark and a trailing CR on a line are stripped.

Spark's CSV reader applies one header and one encoding to all files and does not expose line numbers.
Files are therefore read as splittable text and parsed with SQL functions.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_except,
    array_intersect,
    array_position,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    decode,
    endswith,
    explode,
    expr,
    format_number,
    get,
    is_valid_utf8,
    isnull,
    length,
    lit,
    lower,
    min_by,
    monotonically_increasing_id,
    nullif,
    posexplode,
    raise_error,
    regexp_extract,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    url_decode,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BinaryType,
    DecimalType,
    StructField,
    StructType,
    TimestampType,
)

from ledgermill.operators.validation import OMITTED, validate
from ledgermill.schemas import BIGINT, DETAIL_TABLES, TEXT, TableSpec
from ledgermill.sources.filesystem import Folder, ListedFile, escape_glob
from ledgermill.sources.scratch import (
    literal_rows,
    materialize,
    materialize_and_measure,
    empty_dataframe,
    scratch_path,
)

SEPARATOR = ";"
UTF8, FALLBACK_ENCODING = "UTF-8", "ISO-8859-1"
BAD_HEADER = "bad_header"
FIELD_COUNT = "field_count"

_COPY_PREFIX = "copy"
# Size of the id range that monotonically_increasing_id() reserves for each partition.
_ROW_IDS_PER_PARTITION = 1 << 33
_FILE_METADATA_TYPES = {"n_bytes": BIGINT, "modified_at": TimestampType()}
_ROUTED_SCHEMA, _LINES_SCHEMA = (
    StructType([StructField(*column) for column in columns.items()])
    for columns in (
        {"file_path": TEXT, "path": TEXT, **_FILE_METADATA_TYPES, "table_name": TEXT},
        {
            "uri": TEXT,
            "file_name": TEXT,
            **_FILE_METADATA_TYPES,
            "split": BIGINT,
            "place": BIGINT,
            "raw": BinaryType(),
        },
    )
)


def is_csv(file: ListedFile) -> bool:
    return file.name.lower().endswith(".csv")


def file_name_glob(tables: Sequence[TableSpec]) -> str:
    """Build a case-insensitive glob that matches the CSV file names of ``tables``."""
    names = [f"{spec.name}.csv" for spec in tables]
    return (
        "{"
        + re.sub(
            "[a-z]", lambda letter: f"[{letter[0]}{letter[0].upper()}]", ",".join(names)
        )
        + "}"
    )


def has_column(name: str) -> Column:
    """Return a predicate that matches files whose header contains the column ``name``."""
    return array_contains("header", name)


def _relative_path(path: Column, root: Folder) -> Column:
    relative_path = substr(path, lit(len(root.path.rstrip("/")) + 2))
    return coalesce(nullif(relative_path, lit("")), substring_index(path, "/", -1))


def _file_stem(path: Column) -> Column:
    return regexp_extract(lower(path), r"([^/]*)\.csv\z", 1)


def _names_array(names: Sequence[str]) -> Column:
    return split(lit(",".join(names)), ",")


def header_checks(spec: TableSpec) -> dict[str, Column]:
    """Build columns that check ``header`` against ``spec``: ``omitted`` and ``unknown`` names, and ``header_ok``."""
    header = col("header")
    columns = _names_array(spec.columns)
    required = _names_array(
        [
            field.name
            for field in spec.fields
            if field.required and field.name != spec.serial
        ]
    )
    is_subset = size(array_intersect(header, columns)) == size(header)
    return {
        OMITTED: array_except(columns, header),
        "unknown": F.filter(header, lambda name: ~array_contains(columns, name)),
        "header_ok": is_subset & (size(array_except(required, header)) == 0),
    }


def match_table_name(file: ListedFile, tables: Sequence[TableSpec]) -> str | None:
    """Return the name of the table in ``tables`` that matches the file name, or None."""
    return next(
        (spec.name for spec in tables if file.name.lower() == f"{spec.name}.csv"), None
    )


def build_routing_df(
    spark: SparkSession, files: Iterable[ListedFile], tables: Sequence[TableSpec]
) -> DataFrame:
    return literal_rows(
        spark,
        [(*file, match_table_name(file, tables)) for file in files],
        _ROUTED_SCHEMA,
    )


def route_files(
    spark: SparkSession, folder: str, tables: Sequence[TableSpec] = DETAIL_TABLES
) -> DataFrame:
    """List files of any name or size under ``folder`` with their ``table_name`` or null, without opening them."""
    return build_routing_df(spark, Folder(spark, folder).files(), tables)


def _read_raw_lines(
    spark: SparkSession, files: Iterable[ListedFile], staging: Folder
) -> DataFrame:
    """Read raw lines. Spark cannot open hidden files (``_`` or ``.`` prefix), so they are copied to ``staging``."""
    paths = []
    for file in files:
        is_hidden = file.name.startswith(("_", "."))
        paths.append(
            staging.receive_copy(file.path, f"{file.file_path}/{_COPY_PREFIX}")
            if is_hidden
            else file.path
        )
    if not paths:
        return empty_dataframe(spark, _LINES_SCHEMA)
    return spark.read.text(
        list(map(escape_glob, paths)), lineSep="\n", recursiveFileLookup=True
    ).select(
        col("_metadata.file_path").alias("uri"),
        lower("_metadata.file_name").alias("file_name"),
        col("_metadata.file_size").alias("n_bytes"),
        col("_metadata.file_modification_time").alias("modified_at"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("place"),
        col("value").cast("binary").alias("raw"),
    )


@dataclass(frozen=True)
class CsvFolder:
    """A snapshot of a set of CSV files.

    ``lines`` holds the raw lines. ``splits`` has one row per input split, with its file metadata and
    the offsets that convert a position in the split to a line number. ``layouts`` holds the distinct
    pairs of table name and whether a file of that table has an id column.
    """

    lines: DataFrame
    splits: DataFrame
    separator: str
    layouts: frozenset[tuple[str, bool]] = frozenset()

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        folder: str,
        tables: Sequence[TableSpec] | None = None,
        files: Iterable[ListedFile] | None = None,
        separator: str = SEPARATOR,
        as_table: TableSpec | None = None,
    ) -> CsvFolder:
        """Read the CSV files under ``folder``, optionally limited to those of ``tables`` or to ``files``.

        If ``as_table`` is set, every file is assigned to that table regardless of its name.
        """
        root = Folder(spark, folder)
        staging = Folder(spark, scratch_path(spark, "hidden-files"))
        if files is None:
            files = (
                file
                for file in root.files()
                if (match_table_name(file, tables) if tables else is_csv(file))
            )
        lines = _read_raw_lines(spark, files, staging)
        if as_table:
            lines = lines.withColumn("file_name", lit(f"{as_table.name}.csv"))
        # Row ids depend on how this scan was split, so materialize them to keep them stable.
        lines = materialize(lines, "csv-lines")
        path = url_decode(F.replace("uri", lit("+"), lit("%2B")))
        original_path = regexp_replace(
            _relative_path(path, staging), f"/{_COPY_PREFIX}$", ""
        )
        file_path = when(path.startswith(staging.path), original_path).otherwise(
            _relative_path(path, root)
        )
        file_cols = {
            "file_path": file_path,
            "table_name": lit(as_table.name) if as_table else _file_stem(file_path),
        }
        return cls(
            lines, _describe_splits(lines, file_cols, separator), separator
        ).stored()

    def stored(self) -> CsvFolder:
        """Return a copy with ``splits`` materialized and ``layouts`` populated."""
        layouts_agg = collect_set(struct("table_name", has_column("id")))
        splits, layouts = materialize_and_measure(
            self.splits, "csv-splits", layouts_agg
        )
        return replace(self, splits=splits, layouts=frozenset(map(tuple, layouts)))

    def files(self) -> DataFrame:
        """Return one row per file, with its ``file_path``, ``encoding``, ``header`` and ``n_rows``.

        ``table_name`` is the lowercase file name without its extension. ``n_bytes``, ``modified_at`` and
        ``fingerprint`` are used to detect previously seen files.
        """
        first_splits = self.splits.where(col("lines_before") == 0)
        return first_splits.drop(
            "uri", "split", "first_place", "lines_before", "table_lines_before"
        )

    def where(self, condition: Column) -> CsvFolder:
        """Filter the files by ``condition``, which may reference the columns of :meth:`files`."""
        return replace(self, splits=self.splits.where(condition))

    def without(self, files: DataFrame) -> CsvFolder:
        """Exclude ``files`` with an anti join on ``file_path`` and the content ``fingerprint``."""
        return replace(
            self,
            splits=self.splits.join(files, ["file_path", "fingerprint"], "left_anti"),
        )

    def rows(self) -> DataFrame:
        """Return the data rows with ``line``, ``fields``, ``line_no`` and their file metadata.

        ``seq`` orders the rows of each table by file path, then line number.
        """
        line_no = col("place") - col("first_place") + col("lines_before") + 1
        joined_df = self.lines.where(_has_text(col("raw"))).join(
            self.splits, ["uri", "split"]
        )
        data_df = joined_df.withColumn("line_no", line_no).where(col("line_no") > 1)
        decoded_df = data_df.withColumns(
            {
                "seq": col("table_lines_before") + col("line_no"),
                "line": _decode(col("raw"), col("encoding")),
            }
        )
        return decoded_df.withColumn("fields", split("line", re.escape(self.separator)))

    def fields(self, *keep_cols: str) -> DataFrame:
        """Explode rows whose field count matches the header into one row per field. Empty values become null."""
        well_formed_df = self.rows().where(size("fields") == size("header"))
        exploded_df = well_formed_df.select(
            "*", posexplode("fields").alias("index", "value")
        )
        return exploded_df.select(
            *keep_cols,
            "file_path",
            "line_no",
            (col("index") + 1).alias("field_no"),
            get("header", "index").alias("column_name"),
            nullif("value", lit("")).alias("value"),
        )

    def torn_rows(self) -> DataFrame:
        """Return the malformed rows that :meth:`fields` skips, in the quarantine schema."""
        return rejected(
            self.rows().where(size("fields") != size("header")), FIELD_COUNT
        )

    def text_rows(
        self, columns: Sequence[str], keep_cols: Sequence[str | Column] = ()
    ) -> DataFrame:
        """Return the data rows with ``columns`` as strings, resolved against each file's own header."""
        return (
            replace(self, splits=_with_column_indexes(self.splits, columns))
            .rows()
            .select(*keep_cols, *_text_columns(columns))
        )

    def table_rows(self, spec: TableSpec, source_prefix: str = "") -> DataFrame:
        """Cast and validate the rows of the files that match ``spec``. Invalid rows have a non-null ``reason``.

        Each row is identified by ``source`` (the prefixed ``file_path``) and ``position`` (its line number).
        """
        lines = self.lines.where(col("file_name") == f"{spec.name}.csv")
        splits = with_layout(self.splits.where(col("table_name") == spec.name), spec)
        splits = splits.withColumn("source", concat(lit(source_prefix), "file_path"))
        df = replace(self, lines=lines, splits=splits).rows()
        return check_fields(df.withColumnRenamed("line_no", "position"), spec, ["seq"])


def rejected(df: DataFrame, reason: str) -> DataFrame:
    """Project rows from :meth:`CsvFolder.rows` to the quarantine schema with the given ``reason``."""
    return df.select(
        "table_name",
        col("file_path").alias("source"),
        col("line_no").alias("position"),
        "line",
        lit(reason).alias("reason"),
        lit(None).cast("string").alias("column_name"),
    )


def header_names(line: Column, separator: str = SEPARATOR) -> Column:
    return transform(split(line, re.escape(separator)), lambda name: lower(trim(name)))


def with_layout(headers_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add the column indexes and ``header`` checks that :func:`check_fields` requires."""
    return _with_column_indexes(headers_df, spec.columns).withColumns(
        header_checks(spec)
    )


def check_fields(
    df: DataFrame, spec: TableSpec, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Cast and validate rows. Requires ``source``, ``position``, ``line``, ``fields`` and the layout columns."""
    layout_error = when(~col("header_ok"), BAD_HEADER).when(
        size("fields") != size("header"), FIELD_COUNT
    )
    keep_cols = [*keep_cols, OMITTED, "source", "position"]
    reason = coalesce("layout_fault", "reason")
    text_df = df.select(
        *keep_cols,
        "line",
        layout_error.alias("layout_fault"),
        *_text_columns(spec.columns),
    )
    return validate(text_df, spec).select(
        *spec.columns,
        *keep_cols,
        when(reason.isNotNull(), col("line")).alias("line"),
        reason.alias("reason"),
        when(isnull("layout_fault"), col("column_name")).alias("column_name"),
    )


def _with_column_indexes(headers_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    indexes = transform(
        lit(list(columns)),
        lambda name: (array_position("header", name) - 1).cast("int"),
    )
    return headers_df.withColumn("indexes", indexes)


def _text_columns(columns: Sequence[str]) -> list[Column]:
    return [
        expr(f"nullif(get(fields, indexes[{index}]), '')").alias(name)
        for index, name in enumerate(columns)
    ]


def _has_text(raw: Column) -> Column:
    return (length(raw) > 0) & (raw != lit(b"\r"))


def _decode(raw: Column, encoding: Column) -> Column:
    raw = when(
        endswith(raw, lit(b"\r")), substr(raw, lit(1), length(raw) - 1)
    ).otherwise(raw)
    return when(encoding == UTF8, raw.cast("string")).otherwise(
        decode(raw, FALLBACK_ENCODING)
    )


def _describe_splits(
    lines: DataFrame, file_cols: dict[str, Column], separator: str
) -> DataFrame:
    """Compute line offsets and file metadata per input split. The windows process only one row per split.

    A file's fingerprint sums each line's hash multiplied by its line number, so it is sensitive to
    line order but independent of split boundaries.
    """
    line_hash = xxhash64("raw").cast("decimal(19,0)")
    row_offset = col("place") % _ROW_IDS_PER_PARTITION
    splits = lines.groupBy("uri", "file_name", "n_bytes", "modified_at", "split").agg(
        F.min("place").alias("first_place"),
        min_by("raw", "place").alias("first_line"),
        count(lit(1)).alias("n_lines"),
        count_if(_has_text(col("raw"))).alias("n_filled"),
        bool_and(is_valid_utf8(col("raw").cast("string"))).alias("is_utf8"),
        F.sum(line_hash).alias("hash_sum"),
        (
            F.sum(line_hash * row_offset) - F.sum(line_hash) * (F.min(row_offset) - 1)
        ).alias("weighted_sum"),
    )
    splits = splits.withColumns(file_cols).repartition("table_name")

    table_window = Window.partitionBy("table_name").orderBy("file_path")
    file_window = Window.partitionBy("table_name", "file_path")
    lines_before = F.sum("n_lines").over(file_window.orderBy("split")) - col("n_lines")
    splits = splits.withColumn("lines_before", lines_before).select(
        "uri",
        "split",
        "first_place",
        "file_path",
        "table_name",
        "n_bytes",
        "modified_at",
        (
            F.sum("n_lines").over(table_window) - F.sum("n_lines").over(file_window)
        ).alias("table_lines_before"),
        "lines_before",
        when(bool_and("is_utf8").over(file_window), UTF8)
        .otherwise(FALLBACK_ENCODING)
        .alias("encoding"),
        min_by("first_line", "split").over(file_window).alias("header"),
        F.sum("n_filled").over(file_window).alias("n_rows"),
        F.sum(col("weighted_sum") + col("hash_sum") * col("lines_before"))
        .over(file_window)
        .alias("fingerprint"),
    )
    return splits.withColumns(
        {
            "header": header_names(_decode(col("header"), col("encoding")), separator),
            "n_rows": col("n_rows") - _has_text(col("header")).cast("int"),
            "fingerprint": concat_ws("-", "n_rows", "fingerprint"),
        }
    )


def csv_scan(
    spark: SparkSession,
    paths: str | list[str],
    separator: str = SEPARATOR,
    encoding: str = UTF8,
    quote: str = "",
) -> DataFrame:
    """Read well-formed files that share a header and encoding as string columns. Empty values become null.

    A malformed row or a mismatched header fails the read. Set ``quote`` if fields are quoted.
    """
    return spark.read.csv(
        paths,
        sep=separator,
        encoding=encoding,
        quote=quote,
        header=True,
        enforceSchema=False,
        mode="FAILFAST",
    )


def csv_scan_any_encoding(
    spark: SparkSession,
    folder: str,
    tables: Sequence[TableSpec] | None = None,
    columns: Sequence[str] | None = None,
    separator: str = SEPARATOR,
) -> DataFrame:
    """Read files with mixed encodings and headers into one DataFrame of strings. Empty values become null.

    The result has ``file_path``, ``line_no``, ``torn`` (true if the field count is wrong) and ``columns``,
    which defaults to every column name found in any header.
    """
    files = CsvFolder.read(spark, folder, tables, separator=separator)
    if columns is None:
        columns = sorted(
            files.files()
            .select(explode("header").alias("name"))
            .agg(collect_set("name"))
            .first()[0]
        )
    is_malformed = (size("fields") != size("header")).alias("torn")
    return files.text_rows(columns, ["file_path", "line_no", is_malformed])


def write_csv(df: DataFrame, folder: str, separator: str = SEPARATOR) -> None:
    """Write UTF-8 files with an uppercase header to a new folder, in the format this module reads.

    Values are neither quoted nor trimmed, so a string containing the separator or a line break raises
    an error. Decimals are written without scientific notation.
    """
    output_cols = []
    for field in df.schema:
        text = col(field.name).cast("string")
        if isinstance(field.dataType, DecimalType):
            text = F.replace(format_number(field.name, field.dataType.scale), lit(","))
        elif field.dataType == TEXT:
            error_expr = raise_error(
                f"a value of {field.name} holds the separator or a line break"
            )
            text = when(
                text.rlike(f"{re.escape(separator)}|[\r\n]"), error_expr
            ).otherwise(text)
        output_cols.append(text.alias(field.name.upper()))
    df.select(*output_cols).write.csv(
        folder,
        sep=separator,
        header=True,
        quote="",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )
