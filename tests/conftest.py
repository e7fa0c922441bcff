"""Session-scoped fixtures for the shared SparkSession and the sample data directories."""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from hypothesis import settings
from pyspark.sql import SparkSession

pytest.register_assert_rewrite("tests.support")

settings.register_profile(
    "spark", deadline=None, max_examples=8, database=None, derandomize=True
)
settings.load_profile("spark")

# Non-nullable columns by table. Tables with non-nullable columns also have a unique ID.
_FILLED_COLUMNS = {
    "application_train": ("sk_id_curr", "target"),
    "application_new": (),
    "bureau": (),
    "bureau_balance": (),
    "previous_application": (),
    "installments_payments": (),
    "scoring_requests": ("request_id", "received_at"),
    "backtest_scores": ("loan_id",),
    "csv_lines": ("line_id", "file_name", "header_text", "line_text"),
    "deployed_trees": ("tree_no", "nodes"),
}


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir() -> str:
    """Return the directory of the sample dataset with 250 labelled applicants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the directory of the sample dataset with 2,500 labelled applicants."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def rough_dir(tiny_dir: str, tmp_path_factory: pytest.TempPathFactory) -> str:
    """Copy the tiny dataset, injecting nulls, NaNs and duplicate rows where allowed, and return its directory."""
    output_dir = tmp_path_factory.mktemp("rough")
    rng = np.random.default_rng(3)
    for table_name, non_null_columns in _FILLED_COLUMNS.items():
        table = pq.read_table(f"{tiny_dir}/{table_name}.parquet")
        for index, field in enumerate(table.schema):
            if field.name not in non_null_columns:
                values = table[field.name]
                if pa.types.is_floating(field.type):
                    values = pc.if_else(
                        rng.random(len(table)) < 0.05, float("nan"), values
                    )
                table = table.set_column(
                    index, field, pc.if_else(rng.random(len(table)) < 0.1, None, values)
                )
        if not non_null_columns:
            table = pa.concat_tables(
                [table, table.filter(rng.random(len(table)) < 0.2)]
            )
        pq.write_table(table, output_dir / f"{table_name}.parquet")
    return str(output_dir)
