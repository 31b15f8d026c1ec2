"""Parallel reading of CSV files with line breaks inside quoted fields.

Spark reads a multiline CSV file in a single task, because a task starting mid-file cannot tell
whether it is inside a quoted field. However, a line starts inside a field if and only if an odd
number of quotes precede it, which can be computed with a cumulative sum. This module reads the file
as text in parallel, computes the sum block by block, and reassembles the few multiline records.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    sort_array,
    struct,
    when,
)

from roadflow.operators.ordered import OrderedRows
from roadflow.sources.scratch import materialize

_QUOTED_CELL_PREFIX = r'"[^"]*+(?:""[^"]*+)*+'
_ENDS_INSIDE_CELL = (
    rf'\A(?:(?:{_QUOTED_CELL_PREFIX}"|(?!"))[^,]*+,)*+{_QUOTED_CELL_PREFIX}\z'
)

# Per RFC 4180, quotes may only enclose a field or appear doubled inside a quoted field.
_VALID_CELL = rf'(?:{_QUOTED_CELL_PREFIX}"|[^",\r]*+)'
_VALID_RECORD = rf"\A{_VALID_CELL}(?:,{_VALID_CELL})*+\r?\z"

_POSITION_COLUMNS = ["split", "row"]


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any quoted field spans multiple lines, without parsing the files as CSV."""
    has_unclosed_quote = col("value").contains('"') & col("value").rlike(
        _ENDS_INSIDE_CELL
    )
    return not spark.read.text(path).where(has_unclosed_quote).isEmpty()


def read_multiline_records(spark: SparkSession, path: str) -> DataFrame | None:
    """Return each CSV record's ``text``, position (``place``) and ``is_header`` flag.

    Return None if the quoting violates RFC 4180, since quote counts are then unreliable.
    """
    lines_df = _read_lines(spark, path)
    line = col("line")
    balanced_line = concat(_quote_if("starts_inside"), line, _quote_if("ends_inside"))
    if not lines_df.where(~balanced_line.rlike(_VALID_RECORD)).isEmpty():
        return None

    is_fragment = col("starts_inside") | col("ends_inside")
    record_start = when(~col("starts_inside"), struct("file", *_POSITION_COLUMNS))
    fragments = OrderedRows.of(
        lines_df.where(is_fragment), _POSITION_COLUMNS, key="file"
    ).max_before("opened", record_start)
    multiline_df = fragments.rows.groupBy(
        coalesce(record_start, "opened").alias("place")
    ).agg(
        F.max("is_header").alias("is_header"),
        array_join(
            sort_array(collect_list(struct(*_POSITION_COLUMNS, line)))["line"], "\n"
        ),
    )
    complete_lines_df = lines_df.where(~is_fragment & ~_is_blank(line))
    single_line_df = complete_lines_df.select(
        record_start.alias("place"), "is_header", line
    )
    text = regexp_replace(line, r"\r\z", "").alias("text")
    return materialize(
        single_line_df.union(multiline_df).select("place", "is_header", text),
        "csv-records",
    )


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read each ``line`` with its position and whether it starts or ends inside a quoted field."""
    raw_df = spark.read.text(path, lineSep="\n").select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("row"),
        col("value").alias("line"),
    )
    line = col("line")
    quotes_before = col("quotes_before")
    quote_count = regexp_count(line, lit('"'))
    running_counts = (
        OrderedRows.of(materialize(raw_df, "csv-lines"), _POSITION_COLUMNS, key="file")
        .sum_before("quotes_before", quote_count)
        .sum_before("lines_before", (~_is_blank(line)).cast("int"))
    )
    flagged_df = running_counts.rows.select(
        *raw_df.columns,
        (quotes_before % 2 == 1).alias("starts_inside"),
        ((quotes_before + quote_count) % 2 == 1).alias("ends_inside"),
        (col("lines_before") == 0).alias("is_header"),
    )
    return materialize(flagged_df, "marked-lines")


def _is_blank(line: Column) -> Column:
    return line.isin("", "\r")


def _quote_if(flag_column: str) -> Column:
    return when(col(flag_column), '"').otherwise("")
