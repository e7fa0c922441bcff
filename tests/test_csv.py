"""Tests for CSV record parsing and ingestion. The malformed lines are synthetic."""

import csv
import io
import math
import random

import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from arrears.operators.csv_records import infer_column_types, parse_file
from arrears.plans.ingest import parse_application_csv
from tests.samples import make_table
from tests.support import collect_by_key, collect_records

SMALL_SPLITS_CONF = {
    "spark.sql.files.maxPartitionBytes": 700,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
}
SPECIAL_CHARACTER_TEXT = st.text(alphabet='ab ,"\n\r\t\\#é霧', max_size=8)


def make_csv_lines(spark, *lines):
    rows = [
        (line_id, "loans.csv", header, line)
        for line_id, (header, line) in enumerate(lines)
    ]
    return make_table(
        spark,
        "line_id bigint, file_name string, header_text string, line_text string",
        rows,
    )


def format_csv_record(fields, quoting):
    buffer = io.StringIO()
    csv.writer(buffer, quoting=quoting).writerow(fields)
    return buffer.getvalue().removesuffix("\r\n")


def test_parses_long_quoted_field(spark):
    note = 'say "no", ' * 20_000
    parsed = parse_file(
        make_csv_lines(spark, ("note", format_csv_record([note], csv.QUOTE_ALL))),
        "loans.csv",
        {"note": "string"},
    )
    assert parsed.first().note == note


def test_fields_are_mapped_by_header_and_cast_to_schema(spark):
    cases = {
        ("n,x,b,t", '+7,"1.5E+2",TRUE, padded '): (None, 7, 150.0, True, " padded "),
        ('"t",b,extra,n', '"a,""b""",false,?,-0'): (None, 0, None, False, 'a,"b"'),
        ("n,x,b,t", "1"): (None, 1, None, None, None),
        ("n,x,b,t", '1.0,1d,yes,"NA"'): (None, None, None, None, None),
        ("n,x,b,t", '9223372036854775808,Infinity,t,5" by 7"'): (
            None,
            None,
            None,
            None,
            '5" by 7"',
        ),
        ("n,x,b,t", '" 1","2\n", true,na'): (None, None, None, None, "na"),
        ("n,x,b,t", "1,2,true,t,"): ("too_many_fields", None, None, None, None),
        ("n,x,b,t", '1,2,true,"t,u,v'): ("open_quote", None, None, None, None),
    }
    columns = {"n": "bigint", "x": "double", "b": "boolean", "t": "string"}
    parsed = collect_by_key(
        parse_file(make_csv_lines(spark, *cases, ("n", "")), "loans.csv", columns),
        "line_id",
    )

    assert len(parsed) == len(cases)
    for line_id, ((_, line), expected) in enumerate(cases.items()):
        assert (
            tuple(parsed[line_id][name] for name in ("problem", *columns)) == expected
        )
        assert parsed[line_id]["line_text"] == (line if expected[0] else None)


def test_types_are_inferred_from_all_valid_records(spark):
    header = "id,huge,flag,day,mixed,blank"
    lines = make_csv_lines(
        spark,
        (header, '"1",1,true,2020-01-01,1,NA'),
        (header, "#N/A,9223372036854775808,FALSE,2020-01-02,true"),
        ("late,late,id", ".5,x,-3"),
        (header, 'text,"open'),
    )
    inferred = {
        row.column_name: tuple(row[2:]) for row in infer_column_types(lines).collect()
    }
    assert inferred == {
        "id": ("bigint", 2, 1),
        "huge": ("double", 2, 1),
        "flag": ("boolean", 2, 1),
        "day": ("string", 2, 1),
        "mixed": ("string", 2, 1),
        "blank": ("double", 0, 3),
        "late": ("double", 1, 2),
    }


def test_malformed_lines_are_quarantined_with_raw_text(spark, tmp_path):
    lines = make_csv_lines(spark, ("sk_id_curr", "1"), ("sk_id_curr", '"2'))
    lines.withColumn("file_name", F.lit("application_train.csv")).write.parquet(
        str(tmp_path / "csv_lines.parquet")
    )
    parse_application_csv(spark, str(tmp_path), str(tmp_path))

    valid_df, malformed_df = (
        spark.read.parquet(f"{tmp_path}/application_train/status={s}")
        for s in ("sound", "broken")
    )
    assert valid_df.select("sk_id_curr").collect() == [(1,)]
    assert malformed_df.select("line_text", "problem").collect() == [
        ('"2', "open_quote")
    ]
