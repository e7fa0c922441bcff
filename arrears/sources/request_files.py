"""Read scoring requests from JSON text files.

The request ID is a struct of ``file_name`` and ``line_no``, so identical payloads remain separate requests.
Invalid UTF-8 produces a null payload, which is rejected as malformed without affecting other requests.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from arrears.operators.joins import join_lookup
from arrears.sources.tables import store
from arrears.sources.workspace import new_temp_path

_ENCODED_FILE_NAME_COLUMN = "_metadata.file_name"


def read_request_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read one request per ``.json`` file and one per line of each ``.jsonl`` file in ``folder``."""
    return read_request_bodies(spark, folder, "*.json").union(
        read_request_lines(spark, folder, "*.jsonl")
    )


def read_request_bodies(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Read one request per file, including empty files, with ``line_no`` set to 1."""
    bodies_df = spark.read.text(path, wholetext=True, pathGlobFilter=names)

    # Spark lists zero-byte files but never scans them, so diff the two sets to find them. Neither side opens a file.
    listed_df = spark.createDataFrame(
        pa.table({"uri": pa.array(bodies_df.inputFiles(), pa.string())})
    )
    scanned_df = spark.read.load(path, "binaryFile", pathGlobFilter=names).select(
        _ENCODED_FILE_NAME_COLUMN
    )
    empty_files_df = listed_df.select(
        F.substring_index("uri", "/", -1).alias("name")
    ).exceptAll(scanned_df)
    empty_requests_df = _as_requests(
        empty_files_df.withColumn("value", F.lit("")),
        _decode_file_name("name"),
        F.lit(1),
    )
    return _as_requests(bodies_df, _decode_file_name(), F.lit(1)).union(
        empty_requests_df
    )


def read_request_lines(spark: SparkSession, path: str, names: str = "*") -> DataFrame:
    """Read one request per line, including empty lines, with 1-based line numbers.

    Large files are read in splits. Lines are numbered within each split, then offset by the line count
    of the preceding splits.
    """
    split_key = F.struct(
        _decode_file_name().alias("file_name"),
        "_metadata.file_path",
        "_metadata.file_block_start",
    )
    lines_df = spark.read.text(path, lineSep="\n", pathGlobFilter=names)
    lines_df = lines_df.select(
        split_key.alias("split"), F.monotonically_increasing_id().alias("row"), "value"
    )
    lines_df = store(lines_df, new_temp_path(spark, "request-lines"))

    splits_df = lines_df.groupBy("split").agg(
        F.count("*").alias("n_lines"), F.max("row").alias("last_row")
    )
    last_line_no = F.sum("n_lines").over(
        Window.partitionBy("split.file_path").orderBy("split.file_block_start")
    )
    numbered_df = join_lookup(
        lines_df,
        splits_df.select("split", (last_line_no - F.col("last_row")).alias("shift")),
        "split",
    )
    return _as_requests(
        numbered_df, F.col("split.file_name"), F.col("row") + F.col("shift")
    )


def _decode_file_name(encoded_col: str = _ENCODED_FILE_NAME_COLUMN) -> Column:
    return F.url_decode(F.replace(encoded_col, F.lit("+"), F.lit("%2B")))


def _as_requests(text_df: DataFrame, file_name: Column, line_no: Column) -> DataFrame:
    request_id = F.struct(
        file_name.alias("file_name"), line_no.cast("bigint").alias("line_no")
    )
    return text_df.select(
        request_id.alias("request_id"), F.try_validate_utf8("value").alias("payload")
    )
