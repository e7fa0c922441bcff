"""End-to-end tests for running jobs and scoring requests through the CLI."""

import json

import numpy as np
import pytest

from arrears.cli import main
from arrears.model.bundle import THRESHOLD_CONFIG
from arrears.sources.tables import read_table
from arrears.streaming.scoring import read_responses
from tests.samples import TOY_BUNDLE
from tests.support import assert_same_rows, session_settings


@pytest.fixture
def run(spark):
    with session_settings(spark, {"spark.sql.codegen.hugeMethodLimit": 8000}):
        yield lambda command: main(command.split())


@pytest.mark.parametrize(
    ("file_format", "text", "record_numbers"),
    [
        ("json", '[\n {"a": 0, "c": "x"},\n {"a": 5}\n]\n', [1, 2]),
        ("jsonl", '{"a": 0, "c": "x"}\n\n{"a": 5}\n', [0, 0, 1]),
    ],
)
def test_scores_requests_from_text_files(
    spark, run, tmp_path, file_format, text, record_numbers
):
    requests_path = tmp_path / "calls.txt"
    requests_path.write_text(text)
    TOY_BUNDLE.save(spark, str(tmp_path))
    run(
        f"score-requests --format {file_format} --bundle-dir {tmp_path} --requests {requests_path} --output-dir {tmp_path}"
    )
    assert (
        sorted(
            row.record_no
            for row in spark.read.parquet(str(tmp_path / "answers")).collect()
        )
        == record_numbers
    )


def test_run_writes_result_to_job_output_directory(spark, run, tiny_dir, tmp_path):
    run(f"run select_thresholds --data-dir {tiny_dir} --output-dir {tmp_path}")
    threshold_config = json.loads((tmp_path / THRESHOLD_CONFIG).read_text())
    assert_same_rows(spark.read.parquet(str(tmp_path / "result")), [threshold_config])


def test_scoring_requires_bundle_dir(run, tiny_dir, tmp_path):
    with pytest.raises(SystemExit, match="--bundle-dir"):
        run(f"run score_new_applicants --data-dir {tiny_dir} --output-dir {tmp_path}")
