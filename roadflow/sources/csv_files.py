"""Readers and writers for lossless CSV round trips and the regular counter feed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import col, from_csv, translate
from pyspark.sql.types import DataType, IntegralType, StructField, StructType

from roadflow.functions.names import quoted
from roadflow.functions.numbers import parse_integer
from roadflow.schemas import DOUBLE, RAW_READINGS, STRING, TIMESTAMP_NTZ
from roadflow.sources import files
from roadflow.sources.csv_records import has_quoted_line_breaks, read_multiline_records
from roadflow.sources.scratch import new_path

# Maps each reading column to its header name in a feed file.
FEED_HEADERS = {name: name for name in RAW_READINGS.fieldNames()} | {"ts": "timestamp"}

_DIALECT = {"header": "true", "escape": '"', "encoding": "UTF-8"}

# Limit file size, because streaming readers and other tools cannot split gzipped or multiline CSV.
_ROWS_PER_FILE = 1_000_000

_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}


def write_csv(
    rows: DataFrame, folder: str, mode: str = "errorifexists", gzip: bool = False
) -> None:
    """Write CSV with a header. Nulls become empty cells and empty strings are quoted."""
    timestamp_columns = {
        f.name: col(f.name).cast(STRING)
        for f in rows.schema
        if f.dataType == TIMESTAMP_NTZ
    }
    writer = rows.withColumns(timestamp_columns).write.options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_DIALECT
    )
    writer = writer.options(**_GZIP_OPTIONS) if gzip else writer
    writer.csv(
        folder, mode, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def reader_options(multiline: bool) -> dict[str, str]:
    """Return options that validate each file's header and distinguish nulls from empty strings.

    The parser turns an unquoted empty cell into ``nullValue``, and that value into a null. Using
    a sentinel that never occurs in the data preserves quoted empty cells as empty strings.
    """
    return {
        **_DIALECT,
        "enforceSchema": "false",
        "multiLine": str(multiline).lower(),
        "nullValue": uuid.uuid4().hex,
    }


class CsvFiles:
    """Parallel reader for a CSV file of any size, or a directory of files that share one header.

    With ``multiline``, an initial scan checks for line breaks in quoted cells. Lines are assembled
    into records before parsing only if any are found. Files that also have stray quotes fall back
    to Spark's built-in reader, which uses one task per file.
    """

    def __init__(self, spark: SparkSession, path: str, multiline: bool = True) -> None:
        self._spark, self._path = spark, path
        self._has_breaks = multiline and has_quoted_line_breaks(spark, path)
        self._records = (
            read_multiline_records(spark, path) if self._has_breaks else None
        )

    def headings(self) -> list[str]:
        return self._reader().csv(self._path).columns

    def inferred_types(self) -> list[DataType]:
        """Return the column types that Spark infers from all rows."""
        reader, path = self._reader(), self._path
        if self._records is not None:
            # Cells with line breaks are strings; replacing breaks with letters preserves that type.
            reader, path = self._reader(multiline=False), new_path(
                self._spark, "one-line-cells"
            )
            raw_df = self.read(feed_schema(self.headings()))
            single_line_columns = {
                name: translate(quoted(name), "\r\n", "rn") for name in raw_df.columns
            }
            write_csv(
                raw_df.withColumns(single_line_columns).toDF(
                    *map(str, range(len(single_line_columns)))
                ),
                path,
            )
        return [field.dataType for field in reader.csv(path, inferSchema=True).schema]

    def read(self, schema: StructType, mode: str = "FAILFAST") -> DataFrame:
        """Read with ``schema``, failing on a header mismatch or, by default, a malformed row."""
        if self._records is None:
            return self._reader().csv(self._path, schema, mode=mode)
        options = {"escape": '"', "nullValue": uuid.uuid4().hex}
        header = from_csv("text", feed_schema(schema.names).toDDL(), options)
        distinct_headers = (
            self._records.where("is_header").select(header).distinct().take(2)
        )
        if [list(names) for (names,) in distinct_headers] != [schema.names]:
            raise ValueError(
                f"the files at {self._path} must all have the header {schema.names}"
            )
        row = from_csv("text", schema.toDDL(), options | {"mode": mode}).alias("row")
        data_records = self._records.where(~col("is_header")).orderBy("place")
        return data_records.select(row).select("row.*")

    def _reader(self, multiline: bool = True) -> DataFrameReader:
        return self._spark.read.options(
            **reader_options(multiline and self._has_breaks)
        )


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by :func:`write_csv`."""
    return CsvFiles(spark, path).read(schema)


def write_feed(readings: DataFrame, folder: str) -> None:
    """Append raw readings to a directory in the counter feed format."""
    write_csv(readings.withColumnsRenamed(FEED_HEADERS), folder, mode="append")


def feed_schema(column_names: list[str]) -> StructType:
    """Build an all-string schema, so one unparseable cell does not invalidate the whole row."""
    return StructType([StructField(name, STRING) for name in column_names])


def read_csv_as_strings(
    spark: SparkSession, path: str, description: str, multiline: bool = False
) -> DataFrame:
    """Read a CSV file, or a directory of files that share one header, as string columns."""
    files.require_exists(spark, path, description)
    source = CsvFiles(spark, path, multiline)
    return source.read(feed_schema(source.headings()), mode="PERMISSIVE")


def _cast_cell(cell: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        return parse_integer(cell, data_type)
    return cell.try_cast(data_type)


def cast_feed_columns(
    raw_df: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast the available feed columns to match the declared schema."""
    present_fields = [
        field for field in RAW_READINGS if FEED_HEADERS[field.name] in raw_df.columns
    ]
    return raw_df.select(
        *[
            _cast_cell(col(FEED_HEADERS[f.name]), f.dataType).alias(f.name)
            for f in present_fields
        ],
        *[_cast_cell(col(name), DOUBLE).alias(name) for name in extra_columns],
    )


def read_feed(
    spark: SparkSession,
    path: str,
    multiline: bool = False,
    missing_words: Sequence[str] = (),
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Read feed files that share one header, omitting columns missing from that header.

    Set ``multiline`` if quoted cells may contain line breaks; this costs an extra scan.
    Cells that equal one of ``missing_words`` become null. Outside the feed schema, only
    ``extra_columns`` are kept, as doubles.
    """
    raw_df = read_csv_as_strings(spark, path, "counter feed", multiline)
    if not set(raw_df.columns) & set(FEED_HEADERS.values()):
        raise ValueError(f"the counter feed at {path} has none of the feed's headings")
    raw_df = raw_df.replace(list(missing_words), None) if missing_words else raw_df
    return cast_feed_columns(raw_df, extra_columns)
