"""Point-in-time URL blocklists and allowlists, applied to each capture as of its fetch time.

This module uses only built-in DataFrame functions; no Python runs on the executors.

An entry's ``pattern`` is a host, which also matches its subdomains, optionally followed by a path prefix.
Host matching ignores case, port, user info and a trailing dot. Paths are compared segment by segment.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from arrears.llm.batches import materialize, make_unique_column_name
from arrears.llm.timeline import with_preceding_value
from arrears.operators.joins import join_lookup

# Supported actions, in increasing precedence for entries with the same pattern and timestamp.
ACTIONS = ("remove", "allow", "block")

_SCHEME_AND_USER = r"(?:[A-Za-z][A-Za-z0-9+.\-]*+://|//)?+(?:[^/?#]*@)?+"
_HOST_AND_PORT = r"(\[[^\]/]*+\]|[^/?#:\s]*+)(?::\d*+)?+"
_URL_PATTERN = rf"^\s*+{_SCHEME_AND_USER}{_HOST_AND_PORT}(/[^?#]*+)?+(?:[?#]|\s*+$)"


def build_validity_intervals(
    entries: DataFrame, n_periods: int | None = None
) -> DataFrame:
    """Convert timestamped list entries into validity intervals.

    ``entries`` has ``pattern``, ``action`` (one of ``ACTIONS``), ``listed_at`` and ``expires_at``. An entry is
    valid from ``listed_at`` until it expires or a later entry for its pattern supersedes it; ``remove`` only closes
    the previous interval. A null ``expires_at`` means no expiry. Ties on pattern and timestamp are broken by
    highest precedence, then latest expiry. Entries missing a host, a known action or ``listed_at`` are ignored.

    Returns ``rule`` (the normalized pattern), ``action``, ``valid_from`` and ``valid_to`` (exclusive; null if
    open-ended). Each rule's entries are sorted within ``n_periods`` time ranges to spread skewed rules across tasks.
    """
    pattern = F.col("pattern")
    normalized = entries.filter(
        (F.size(_host_labels(pattern)) > 0) & F.col("action").isin(*ACTIONS)
    ).select(
        _format_rule(_host_labels(pattern), _path_segments(pattern)).alias("key"),
        F.col("listed_at").cast("timestamp").alias("value"),
        F.struct(
            F.array_position(F.lit(list(ACTIONS)), F.col("action")).alias("precedence"),
            F.col("expires_at").isNull().alias("is_lasting"),
            F.col("expires_at").cast("timestamp").alias("expires_at"),
            "action",
        ).alias("entry"),
    )
    changes = materialize(
        normalized.dropna(subset="value")
        .groupBy("key", "value")
        .agg(F.max("entry").alias("entry")),
        "changes",
    )

    # In reverse chronological order, the preceding timestamp is that of the superseding entry.
    intervals = with_preceding_value(
        changes.withColumn("tick", -F.unix_micros("value")), n_periods
    ).select(
        F.col("key").alias("rule"),
        "entry.action",
        F.col("value").alias("valid_from"),
        F.least("preceding", "entry.expires_at").alias("valid_to"),
    )
    return intervals.filter(
        (F.col("action") != "remove") & _is_before("valid_from", "valid_to")
    )


def with_list_verdicts(
    captures: DataFrame, entries: DataFrame, n_periods: int | None = None
) -> DataFrame:
    """Classify each capture (``url``, ``fetched_at``) using the list entries active at its fetch time.

    Among active rules that match a URL, the longest host takes precedence, then the longest path.
    Appends ``verdict`` (``block``, ``allow`` or ``unlisted``) and that rule's ``rule``, ``valid_from`` and
    ``valid_to``. A URL that is null or has no host is ``invalid``, and any other capture without a timestamp is
    ``undated``. Duplicate captures are preserved and get the same verdict.

    Fetch times and intervals are merged in time order, so cost scales with the sum of their counts, not the product.
    """
    intervals = materialize(
        build_validity_intervals(entries, n_periods), "list-intervals"
    )
    url = F.col("url")
    fetched_at = F.col("fetched_at").cast("timestamp")
    rule = F.col("rule")
    depth = F.size(_host_labels(rule)).alias("n_labels"), F.size(
        _path_segments(rule)
    ).alias("n_segments")
    max_labels, max_segments = intervals.agg(*map(F.max, depth)).first()

    capture_keys = captures.select("url", fetched_at.alias("at")).dropna().distinct()
    candidate_rules = _covering_rules(
        F.col("labels"), F.col("segments"), max_labels or 1, max_segments or 0
    )
    candidates = capture_keys.withColumns(
        {"labels": _host_labels(url), "segments": _path_segments(url)}
    ).filter(F.size("labels") > 0)
    candidates = candidates.select(
        "url", "at", F.explode(candidate_rules).alias("rule")
    )
    candidates = join_lookup(
        candidates, intervals.select("rule").distinct(), "rule", "semi"
    )
    candidates = materialize(
        candidates.select("url", F.struct("rule", "at").alias("probe")),
        "list-candidates",
    )

    active_intervals = _join_active_intervals(
        candidates.select("probe.*").distinct(), intervals, n_periods
    )
    matches = join_lookup(candidates, active_intervals, "probe", "inner").select(
        "url", "probe.*", "interval.*"
    )
    longest_match = F.max(
        F.struct(*depth, "rule", "action", "valid_from", "valid_to")
    ).alias("entry")
    decisions = matches.groupBy("url", "at").agg(longest_match)

    temp_name = make_unique_column_name(captures, "decision")
    decision = F.col(temp_name)
    decisions = decisions.select(F.struct("*").alias(temp_name))
    joined = captures.join(
        decisions, (url == decision["url"]) & (fetched_at == decision["at"]), "left"
    )
    verdict = (
        F.when(url.isNull() | (F.size(_host_labels(url)) == 0), "invalid")
        .when(fetched_at.isNull(), "undated")
        .otherwise(F.coalesce(decision["entry"]["action"], F.lit("unlisted")))
    )
    rule_columns = {
        field: decision["entry"][field] for field in ("rule", "valid_from", "valid_to")
    }
    return joined.withColumns({"verdict": verdict, **rule_columns}).drop(temp_name)


def _join_active_intervals(
    probes: DataFrame, intervals: DataFrame, n_periods: int | None
) -> DataFrame:
    """As-of join each distinct ``probe`` (``rule``, ``at``) to its active ``interval``, dropping unmatched probes."""
    key = F.col("rule").alias("key")
    interval = F.struct("action", "valid_from", "valid_to").alias("value")
    starts = intervals.select(key, F.unix_micros("valid_from").alias("tick"), interval)
    events = starts.unionByName(
        probes.select(key, F.unix_micros("at").alias("tick")), allowMissingColumns=True
    )
    probe = F.struct(
        F.col("key").alias("rule"), F.timestamp_micros("tick").alias("at")
    ).alias("probe")
    timeline = with_preceding_value(materialize(events, "list-events"), n_periods)
    latest = timeline.filter(F.col("value").isNull()).select(
        probe, F.col("preceding").alias("interval")
    )
    return latest.filter(
        F.col("interval").isNotNull() & _is_before("probe.at", "interval.valid_to")
    )


def _is_before(time_column: str, end_column: str) -> Column:
    return F.col(end_column).isNull() | (F.col(time_column) < F.col(end_column))


def _host_labels(url: Column) -> Column:
    return F.array_remove(
        F.split(F.lower(F.regexp_extract(url, _URL_PATTERN, 1)), r"\."), ""
    )


def _path_segments(url: Column) -> Column:
    return F.array_remove(
        F.split(F.rtrim(F.regexp_extract(url, _URL_PATTERN, 2)), "/"), ""
    )


def _format_rule(labels: Column, segments: Column) -> Column:
    return F.concat_ws("/", F.concat_ws(".", labels), segments)


def _covering_rules(
    labels: Column, segments: Column, max_labels: int, max_segments: int
) -> Column:
    """Generate every rule that could match a URL, up to the maximum host and path depth in the list."""
    label_counts = F.sequence(F.lit(1), F.least(F.size(labels), F.lit(max_labels)))
    segment_counts = F.sequence(
        F.lit(0), F.least(F.size(segments), F.lit(max_segments))
    )

    def build_host_rules(n_labels: Column) -> Column:
        host = F.slice(labels, -n_labels, n_labels)
        return F.transform(
            segment_counts,
            lambda n_segments: _format_rule(host, F.slice(segments, 1, n_segments)),
        )

    return F.flatten(F.transform(label_counts, build_host_rules))
