"""Tests for running a corpus job from the command line."""

from arrears.llm.__main__ import main
from arrears.llm.warc import read_archive


def test_job_writes_result_and_archive_files(spark, tiny_dir, tmp_path):
    main(["archived_pages", "--data-dir", tiny_dir, "--output-dir", str(tmp_path)])
    assert (
        spark.read.parquet(f"{tmp_path}/result").count()
        == read_archive(spark, f"{tmp_path}/archive").count()
        > 0
    )
