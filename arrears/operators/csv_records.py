"""Parsing of raw CSV records that each include the header of their export.

The input has the columns ``line_id``, ``file_name``, ``header_text`` and ``line_text``. Each record
is parsed against its own header, so exports may differ in column order and no shuffle is needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.functions.columns import typed_literal, quoted
from arrears.functions.csv_text import (
    has_open_quote,
    inferred_type,
    present,
    split_fields,
    typed,
)

# Maps a file's column names to their types: bigint, double, boolean or string.
Layout = Mapping[str, str]

_LINE_COLUMNS = ("line_id", "file_name", "header_text", "line_text")


def split_records(lines: DataFrame) -> DataFrame:
    """Append the header's ``names``, the record's ``fields`` and its ``problem`` to every non-empty line.

    ``problem`` is ``open_quote``, ``too_many_fields`` or null. A line with fewer fields than its header is valid.
    """
    line = F.col("line_text")
    parsed = F.struct(
        split_fields(F.col("header_text")).alias("names"),
        split_fields(line).alias("fields"),
    )
    problem = F.when(has_open_quote(line), "open_quote").when(
        F.size("fields") > F.size("names"), "too_many_fields"
    )
    # The generator blocks predicate pushdown, which would otherwise split each line again for every reference.
    return (
        lines.filter(line != "")
        .select("*", F.inline_outer(F.array(parsed)))
        .withColumn("problem", problem)
    )


def parse_files(lines: DataFrame, layouts: Mapping[str, Layout]) -> DataFrame:
    """Parse the records of the named files in one pass. Use ``get_typed_columns`` to unpack a file's values.

    The result has the input columns, ``problem``, and an array of values for each type. Valid
    records keep only their parsed values, and malformed records only their raw text.
    """
    is_valid = F.col("problem").isNull()

    # Use one loop per type: an expression per column would exceed the JVM's method size limit for compilation.
    def parse_values(dtype: str) -> Column:
        names_by_file = {
            file_name: _get_column_names_by_type(layout, dtype)
            for file_name, layout in layouts.items()
        }
        raw_values = F.transform(
            typed_literal(names_by_file, "map<string,array<string>>")[
                F.col("file_name")
            ],
            _get_field_by_name,
        )
        return F.when(
            is_valid, F.transform(raw_values, lambda text: typed(text, dtype))
        ).alias(f"{dtype}_values")

    return split_records(lines.filter(F.col("file_name").isin(*layouts))).select(
        "line_id",
        "file_name",
        *[
            F.when(~is_valid, F.col(name)).alias(name)
            for name in ("header_text", "line_text")
        ],
        "problem",
        *map(
            parse_values,
            sorted({dtype for layout in layouts.values() for dtype in layout.values()}),
        ),
    )


def get_typed_columns(layout: Layout) -> list[Column]:
    """Return expressions that extract one file's typed columns from its rows in the ``parse_files`` output."""
    return [
        F.expr(
            f"{dtype}_values[{_get_column_names_by_type(layout, dtype).index(name)}] AS {quoted(name)}"
        )
        for name, dtype in layout.items()
    ]


def parse_file(lines: DataFrame, file_name: str, layout: Layout) -> DataFrame:
    """Parse a single file with ``parse_files`` and unpack its values into columns."""
    return parse_files(lines, {file_name: layout}).select(
        *_LINE_COLUMNS, "problem", *get_typed_columns(layout)
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer each file's column types from all valid records, and count present and missing values."""
    valid_df = split_records(lines).filter(F.col("problem").isNull())
    cells = (
        valid_df.withColumn(
            "repeats_names", F.size(F.array_distinct("names")) < F.size("names")
        )
        .select("*", F.posexplode("names").alias("position", "column_name"))
        .filter(
            ~F.col("repeats_names")
            | (F.array_position("names", F.col("column_name")) == F.col("position") + 1)
        )
        .select(
            "file_name",
            "column_name",
            "position",
            present(F.get("fields", "position")).alias("value"),
        )
    )
    column_stats = cells.groupBy("file_name", "column_name").agg(
        inferred_type(F.col("value")).alias("inferred_type"),
        F.count("value").alias("n_present"),
        F.count_if(F.col("position") == 0).alias("n_leading"),
    )
    # Every record has exactly one cell at position 0, so these counts sum to the file's record count.
    n_records = F.sum("n_leading").over(Window.partitionBy("file_name"))
    return column_stats.withColumn("n_missing", n_records - F.col("n_present")).drop(
        "n_leading"
    )


def _get_field_by_name(name: Column) -> Column:
    return F.get("fields", F.array_position("names", name).cast("int") - 1)


def _get_column_names_by_type(layout: Layout, dtype: str) -> list[str]:
    return [name for name in layout if layout[name] == dtype]
