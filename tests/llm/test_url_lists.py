"""Test the temporal URL list join against a reference implementation. All hosts are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from arrears.llm.url_lists import ACTIONS, build_validity_intervals, with_list_verdicts
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    sort_rows,
    values,
    with_conflicting_columns,
)
from tests.support import get_executed_plan, collect_records


def apply_url_lists(spark, captures, entries, **options):
    captures = spark.createDataFrame(captures, "url string, second long")
    entries = spark.createDataFrame(
        entries, "pattern string, action string, listed_at long, expires_at long"
    )
    return with_list_verdicts(
        with_conflicting_columns(
            captures.withColumn("fetched_at", F.timestamp_seconds("second"))
        ),
        with_conflicting_columns(
            entries.withColumns(
                {name: F.timestamp_seconds(name) for name in entries.columns[2:]}
            )
        ),
        **options,
    )


def expected_verdict(url, fetched_at, entries):
    host, _, path = url.removeprefix("https://").partition("/")
    active_rules = [(0, 0, "unlisted", None)]
    for pattern in {entry[0] for entry in entries}:
        rule_host, _, rule_path = pattern.partition("/")
        matches = f".{host}".endswith(f".{rule_host}") and (
            not rule_path or f"{path}/".startswith(f"{rule_path}/")
        )
        history = [
            (
                listed_at,
                ACTIONS.index(action),
                float("inf") if expires_at is None else expires_at,
            )
            for entry_pattern, action, listed_at, expires_at in entries
            if entry_pattern == pattern and listed_at <= fetched_at
        ]
        if (
            matches
            and history
            and (latest := max(history))[1] > 0
            and fetched_at < latest[2]
        ):
            active_rules.append(
                (len(rule_host), len(rule_path), ACTIONS[latest[1]], pattern)
            )
    return max(active_rules)[2:]


@pytest.mark.parametrize("n_periods", [1, 7, 1000])
def test_verdicts_match_reference_implementation(spark, n_periods):
    rng = random.Random(n_periods)
    hosts = ["a.test", "www.a.test", "x.www.a.test", "ba.test"]
    paths = ["", "/en", "/en/1", "/english"]
    patterns = [host + path for host in hosts for path in paths]
    choices = (patterns, ACTIONS, range(-20, 20), [None] * 50 + [*range(-20, 30)])
    entries = [tuple(map(rng.choice, choices)) for _ in range(150)]
    captures = [
        (f"https://{rng.choice(patterns)}", rng.randrange(-25, 35)) for _ in range(800)
    ]
    result = apply_url_lists(spark, captures, entries, n_periods=n_periods)
    expected = sort_rows(
        (url, second, *expected_verdict(url, second, entries))
        for url, second in captures
    )
    assert (
        values(collect_records(result), "url", "second", "verdict", "rule") == expected
    )
    assert not any(
        name in get_executed_plan(result)
        for name in ("EvalPython", "MapIn", "Cartesian", "NestedLoop")
    )


def test_validity_interval_ends_at_expiry_or_next_entry(spark):
    changes = [
        ("block", 1, None),
        ("allow", 5, 7),
        ("block", 9, 99),
        ("remove", 12, None),
        ("block", 20, None),
    ]
    rows = [("a.test", *change) for change in changes] + [("b.test", "block", 3, 3)]
    entries = spark.createDataFrame(
        rows, "pattern string, action string, listed_at long, expires_at long"
    )
    intervals = build_validity_intervals(entries).selectExpr(
        "bigint(valid_from)", "bigint(valid_to)", "action"
    )
    assert sorted(intervals.collect()) == [
        (1, 5, "block"),
        (5, 7, "allow"),
        (9, 12, "block"),
        (20, None, "block"),
    ]


def test_join_handles_skewed_host_with_subsecond_intervals(spark):
    row_id = F.col("id")
    action = F.when(row_id % 2 == 0, "block").otherwise("allow").alias("action")
    entries = spark.range(100_000).select(
        F.lit("a.test").alias("pattern"),
        action,
        F.timestamp_micros(2 * row_id).alias("listed_at"),
        F.lit(None).alias("expires_at"),
    )
    fetched_at = F.timestamp_micros(2 * row_id + 1).alias("fetched_at")
    captures = spark.range(100_000).select(
        F.concat(F.lit("https://a.test/"), row_id).alias("url"), fetched_at, action
    )
    assert (
        with_list_verdicts(captures, entries).filter("verdict = action").count()
        == 100_000
    )


def test_capture_and_entry_edge_cases(spark):
    entries = [
        *[("Bad.Test.", "block", 10, 20)] * 2,
        ("https://bad.test/fine/", "allow", 0, None),
        ("[::1]", "block", 0, None),
        (None, "block", 0, None),
        ("", "block", 0, None),
        ("ok.test", None, 0, None),
        ("ok.test", "block", None, 99),
    ]
    cases = [
        ("HTTP://user:x@WWW.BAD.TEST.:8080/a?b#c", 10, "block"),
        (" bad.test ", 19, "block"),
        (" bad.test ", 19, "block"),
        ("https://bad.test", 9, "unlisted"),
        ("https://bad.test", 20, "unlisted"),
        ("https://bad.test/fine?page=2", 15, "allow"),
        ("https://bad.test/finer", 15, "block"),
        ("https://bad.test@ok.test/?to=bad.test", 15, "unlisted"),
        ("http://[::1]:80/", 15, "block"),
        ("https://" + "a." * 50_000 + "bad.test" + "/b" * 50_000, 15, "block"),
        ("https://bad.test", None, "undated"),
        ("https:///path", 15, "invalid"),
        ("not a url", 15, "invalid"),
        ("", 15, "invalid"),
        (None, None, "invalid"),
    ]
    result = collect_records(
        apply_url_lists(spark, [case[:2] for case in cases], entries)
    )
    assert values(result, "url", "second", "verdict") == sort_rows(cases)
    assert_conflicting_columns_preserved(result, replaced=["rule"])


def test_empty_tables(spark):
    assert (
        collect_records(apply_url_lists(spark, [], [("a.test", "block", 0, None)]))
        == []
    )
    assert values(
        collect_records(apply_url_lists(spark, [("https://a.test", 1)], [])), "verdict"
    ) == [("unlisted",)]
