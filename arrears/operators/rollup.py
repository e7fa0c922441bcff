"""Child-to-parent aggregation, in a single pass or incrementally from partial aggregates (subtotals)."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import quoted
from arrears.operators.pivot import StatusPivot

Statistic = Literal["count", "sum", "mean", "min", "max"]

_ROW_COUNT_COLUMN = "n_rows"

# SQL templates for each statistic: one to aggregate child rows and one to merge partial aggregates.
_ROW_AGGREGATE_SQL = {
    "count": "count({})",
    "sum": "coalesce(sum(double({})), 0)",
    "mean": "avg({})",
    "min": "min({})",
    "max": "max({})",
}
_SUBTOTAL_AGGREGATE_SQL = {
    "count": "sum({})",
    "sum": "sum({})",
    "min": "min({})",
    "max": "max({})",
}


@dataclass(frozen=True)
class Measure:
    """An aggregate statistic of one column. Nulls are ignored; counts and sums are 0 if all values are null."""

    name: str
    statistic: Statistic
    source: str

    def over_rows(self) -> Column:
        """Return the aggregate expression over child rows."""
        return self._named(
            _ROW_AGGREGATE_SQL[self.statistic].format(quoted(self.source))
        )

    def parts(self) -> list["Measure"]:
        """Decompose this measure into mergeable partial aggregates."""
        statistics = ("sum", "count") if self.statistic == "mean" else (self.statistic,)
        return [
            Measure(f"{self.source}_{statistic}", statistic, self.source)
            for statistic in statistics
        ]

    def over_subtotals(self) -> Column:
        """Return the aggregate expression that computes this measure from its ``parts``."""
        merge_sql = ", ".join(
            _SUBTOTAL_AGGREGATE_SQL[part.statistic].format(quoted(part.name))
            for part in self.parts()
        )
        return self._named(
            f"try_divide({merge_sql})" if self.statistic == "mean" else merge_sql
        )

    def _named(self, agg_sql: str) -> Column:
        return F.expr(f"{agg_sql} AS {quoted(self.name)}")


@dataclass(frozen=True)
class Rollup:
    """Aggregates to one row per non-null ``key``, with ``measures`` and optional counts per status.

    Measures and counts share a single aggregation. Rows are combined map-side before the shuffle,
    so a hot key emits only one row per task and needs no salting.
    """

    key: str
    measures: tuple[Measure, ...]
    pivot: StatusPivot | None = None

    @property
    def measure_names(self) -> list[str]:
        """Names of the measures, in output order."""
        return [measure.name for measure in self.measures]

    @property
    def grain(self) -> list[str]:
        """Columns that uniquely identify a subtotal row."""
        return [self.key, self.pivot.source] if self.pivot else [self.key]

    @property
    def inputs(self) -> list[str]:
        """Columns required in the child rows."""
        return list(
            dict.fromkeys([*self.grain, *(measure.source for measure in self.measures)])
        )

    def statuses(self, df: DataFrame) -> tuple[str, ...]:
        """Collect the distinct statuses of rows with a non-null key."""
        return self.pivot.discover(self._keyed(df)) if self.pivot else ()

    def seen(self, df: DataFrame) -> DataFrame:
        """Return the same values as ``statuses`` in a DataFrame, with no cardinality limit."""
        return self.pivot.seen(self._keyed(df))

    def apply(self, df: DataFrame, statuses: Sequence[str] = ()) -> DataFrame:
        """Aggregate batch or streaming child rows, with one count column for each of ``statuses``."""
        count_aggs = self.pivot.counts(statuses, F.lit(1)) if self.pivot else []
        return (
            self._keyed(df)
            .groupBy(self.key)
            .agg(*[m.over_rows() for m in self.measures], *count_aggs)
        )

    def apply_listed(self, df: DataFrame, statuses_df: DataFrame) -> DataFrame:
        """Aggregate child rows with one array of counts covering ``statuses_df``, with no cardinality limit."""
        return self.pivot.completed(self.finish_sparse(self.subtotals(df)), statuses_df)

    def status_cells(self, df: DataFrame) -> DataFrame:
        """Return status counts in long format, including zeros: ``key``, ``status``, ``feature_name`` and ``n``."""
        counts_rollup = replace(self, measures=())
        return self.pivot.as_rows(
            counts_rollup.apply_listed(df, self.seen(df)), self.key
        )

    def subtotals(self, df: DataFrame) -> DataFrame:
        """Compute mergeable partial aggregates of child rows per key and status."""
        partial_aggs = [part.over_rows() for part in self._parts()]
        return (
            self._keyed(df)
            .groupBy(*self.grain)
            .agg(F.count("*").alias(_ROW_COUNT_COLUMN), *partial_aggs)
        )

    def merge(self, subtotals_df: DataFrame) -> DataFrame:
        """Merge the subtotals of multiple batches into one row per key and status."""
        merge_aggs = [part.over_subtotals() for part in self._parts()]
        return subtotals_df.groupBy(*self.grain).agg(
            F.sum(_ROW_COUNT_COLUMN).alias(_ROW_COUNT_COLUMN), *merge_aggs
        )

    def finish(
        self, subtotals_df: DataFrame, statuses: Sequence[str] = ()
    ) -> DataFrame:
        """Compute final aggregates from subtotals, equivalent to calling ``apply`` on the underlying rows."""
        count_aggs = (
            self.pivot.counts(statuses, F.col(_ROW_COUNT_COLUMN)) if self.pivot else []
        )
        return subtotals_df.groupBy(self.key).agg(
            *[m.over_subtotals() for m in self.measures], *count_aggs
        )

    def finish_sparse(self, subtotals_df: DataFrame) -> DataFrame:
        """Compute the measures and the pivot's sparse ``own_counts`` from subtotals with one row per key and status."""
        measure_aggs = [measure.over_subtotals() for measure in self.measures]
        return subtotals_df.groupBy(self.key).agg(
            *measure_aggs, self.pivot.own_counts(F.col(_ROW_COUNT_COLUMN))
        )

    def listed(self, df: DataFrame) -> list[Column | str]:
        """Return this rollup's columns in ``df``, with the status counts packed into one array."""
        return [*self.measure_names, *([self.pivot.as_list(df)] if self.pivot else [])]

    def _keyed(self, df: DataFrame) -> DataFrame:
        return df.filter(F.col(self.key).isNotNull())

    def _parts(self) -> list[Measure]:
        return list(
            dict.fromkeys(part for measure in self.measures for part in measure.parts())
        )
