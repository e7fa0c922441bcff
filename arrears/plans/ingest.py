"""Jobs that ingest raw CSV data from the ``csv_lines`` table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.table import get_engineered_columns, feature_table
from arrears.operators.csv_records import (
    infer_column_types,
    parse_file,
    parse_files,
    get_typed_columns,
)
from arrears.schema import APPLICANT_ID, TARGET, TRAINING_TABLES, HistoryTables
from arrears.sources.tables import read_table, ensure_parallelism, store
from arrears.sources.workspace import new_temp_path

__all__ = ["features_from_csv", "infer_csv_schema", "parse_application_csv"]


def parse_application_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse applications, casting columns by header name, and write valid and malformed rows separately."""
    output_dir = output_dir or new_temp_path(spark, "delivery")
    schema = TRAINING_TABLES["application_train"]
    parsed = parse_file(_read_lines(spark, data_dir), "application_train.csv", schema)
    stored = store(_with_status(parsed), f"{output_dir}/application_train", ["status"])
    return stored.select("line_id", "problem", *schema)


def infer_csv_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the inferred type and fill rate of each CSV column, for review before agreeing on a schema."""
    return infer_column_types(_read_lines(spark, data_dir))


def features_from_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all five CSV files, quarantine malformed rows, and write a feature table built from the valid rows."""
    output_dir = output_dir or new_temp_path(spark, "delivery")
    schemas = {f"{table}.csv": schema for table, schema in TRAINING_TABLES.items()}
    parsed = parse_files(_read_lines(spark, data_dir), schemas)
    records = store(
        _with_status(parsed), f"{output_dir}/records", ["status", "file_name"]
    )

    def get_valid_rows(table: str) -> DataFrame:
        valid_records = records.filter(
            (F.col("status") == "sound") & (F.col("file_name") == f"{table}.csv")
        )
        return valid_records.select(
            "line_id", *get_typed_columns(TRAINING_TABLES[table])
        )

    features = feature_table(
        get_valid_rows("application_train"),
        HistoryTables(*map(get_valid_rows, HistoryTables._fields)),
    )
    stored = store(features, f"{output_dir}/features")
    return stored.select(
        "line_id", APPLICANT_ID, TARGET, *get_engineered_columns(stored)
    )


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, data_dir, "csv_lines"))


def _with_status(parsed: DataFrame) -> DataFrame:
    """Add a ``status`` partition column so valid and malformed records can be separated with a single parse."""
    return parsed.withColumn(
        "status", F.when(F.col("problem").isNull(), "sound").otherwise("broken")
    )
