"""Reader for portable counter CSV files, whose headers vary from file to file.

Spark's CSV reader applies one column order to all files. Here the files are read as lines, which
lets Spark split a large file, and each line is joined to the column positions of its file.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    concat,
    get,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    transform,
    url_decode,
    when,
)
from pyspark.sql.types import DataType

from roadflow.functions.numbers import parse_decimal_number, parse_integer
from roadflow.schemas import DOUBLE, RAW_READINGS, STRING
from roadflow.sources import files
from roadflow.sources.csv_files import FEED_HEADERS
from roadflow.sources.scratch import materialize

# Cell values parsed as null. "None" is excluded because it means "no special event".
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "<NA>", "NULL", "null", "NaN", "nan")

_CELL_AND_COMMA = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


class CounterFiles(NamedTuple):
    """Typed readings, and the lines rejected for having more cells than their header."""

    readings: DataFrame
    rejected: DataFrame


def _unquote(cell: Column) -> Column:
    unquoted = replace(cell.substr(lit(2), length(cell) - 2), lit('""'), lit('"'))
    return when(cell.like('"%"'), unquoted).otherwise(cell)


def _split_cells(line: Column) -> Column:
    cells = regexp_extract_all(concat(line, lit(",")), lit(_CELL_AND_COMMA))
    return when(line.contains('"'), transform(cells, _unquote)).otherwise(
        split(line, ",")
    )


def _cast_cell(
    cell: Column, data_type: DataType, missing_words: Sequence[str]
) -> Column:
    if data_type == STRING:
        value = cell
    elif data_type == DOUBLE:
        value = parse_decimal_number(cell)
    else:
        value = parse_integer(cell, data_type)
    return when(~cell.isin(*missing_words), value)


def _read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read non-empty lines in a single scan, with ``place`` as the sort key within each file."""
    lines = spark.read.text(folder, lineSep="\n").select(
        url_decode(replace("_metadata.file_name", lit("+"), lit("%2B"))).alias(
            "file_name"
        ),
        struct(
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
        ).alias("place"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )
    return materialize(lines.where(col("line") != ""), "counter-lines")


def _parse_headers(lines: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Return each file's header position, column count and ``wanted`` indexes (-1 if missing)."""
    indexes = [
        (array_position("headings", header) - 1).cast("int") for header in wanted
    ]
    first_lines = lines.groupBy("file_name").agg(
        F.min(struct("place", "line")).alias("first")
    )
    return first_lines.withColumn("headings", _split_cells(col("first.line"))).select(
        "file_name",
        col("first.place").alias("header_place"),
        size("headings").alias("width"),
        array(indexes).alias("indexes"),
    )


def read_counter_files(
    spark: SparkSession,
    folder: str,
    missing_words: Sequence[str] = NULL_MARKERS,
    extra_columns: Sequence[str] = (),
) -> CounterFiles:
    """Read a directory of UTF-8 files into one table of raw readings with their ``file_name``.

    Columns are matched by header name. Missing columns, missing trailing cells, null markers and
    unparseable numbers become null. Whitespace is not trimmed. Outside the feed schema, only
    ``extra_columns`` are kept, as doubles, defaulting to 0 in files whose header lacks them.
    """
    conflicts = sorted(
        {"file_name", *FEED_HEADERS, *FEED_HEADERS.values()} & set(extra_columns)
    )
    if conflicts:
        raise ValueError(
            f"{conflicts} cannot be extra columns: every reading has them already"
        )
    headers = FEED_HEADERS | {name: name for name in extra_columns}
    data_types = {f.name: f.dataType for f in RAW_READINGS} | dict.fromkeys(
        extra_columns, DOUBLE
    )
    files.require_exists(spark, folder, "folder of counter files")
    lines = _read_lines(spark, folder)
    data_lines = (
        lines.join(
            materialize(_parse_headers(lines, headers.values()), "counter-headers"),
            "file_name",
        )
        .where(col("place") != col("header_place"))
        .withColumn("cells", _split_cells(col("line")))
    )

    def extract_cell(position: int, name: str) -> Column:
        index = col("indexes")[position]
        default = "0" if name in extra_columns else None
        return when(index >= 0, get("cells", index)).otherwise(default).alias(name)

    has_valid_width = size("cells") <= col("width")
    raw_df = data_lines.where(has_valid_width).select(
        "file_name", *[extract_cell(*column) for column in enumerate(headers)]
    )
    typed_columns = {
        name: _cast_cell(col(name), data_type, missing_words)
        for name, data_type in data_types.items()
    }
    reason = lit("too_many_cells").alias("reason")
    return CounterFiles(
        readings=raw_df.withColumns(typed_columns),
        rejected=data_lines.where(~has_valid_width).select("file_name", "line", reason),
    )
