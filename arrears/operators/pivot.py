"""Counts per status, as pivoted columns or a single array, for statuses discovered at runtime."""

import hashlib
import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.functions.columns import FEATURE_NAME, feature_name

_SUFFIX = "_count"
_LIST_TYPE = "array<struct<status:string,n:bigint>>"


@dataclass(frozen=True)
class StatusPivot:
    """Counts rows by the exact value of the ``source`` column, as features named ``<prefix><status>_count``."""

    source: str
    prefix: str

    @property
    def list_name(self) -> str:
        """Name of the array column produced by ``as_list``."""
        return f"{self.prefix}counts"

    def feature_name(self, status: str) -> str:
        """Return the name of a status count in feature lists and requests, keeping the status verbatim."""
        return f"{self.prefix}{status}{_SUFFIX}"

    def column_name(self, status: str) -> str:
        """Return the sanitised column name for a status count.

        Spark and most catalogs are case-insensitive and restrict punctuation, but ``Active`` and ``active``
        are distinct statuses. A single capitalised word is used as is; any other value is normalised and
        given a hash suffix. The exact feature name is preserved in the column metadata.
        """
        if re.fullmatch("[A-Z][a-z]*", status):
            return self.feature_name(status)
        slug = re.sub("[^a-z0-9]+", "_", status.lower()).strip("_")[:40]
        return self.feature_name(
            f"{slug}_{hashlib.sha256(status.encode()).hexdigest()[:10]}"
        )

    def seen(self, df: DataFrame) -> DataFrame:
        """Return the distinct non-null statuses in ``df`` as a DataFrame, with no cardinality limit."""
        return df.select(self._status().alias(self.source)).dropna().distinct()

    def discover(self, df: DataFrame) -> tuple[str, ...]:
        """Collect the distinct statuses in code point order; raise ``ValueError`` if they exceed the pivot limit."""
        limit = int(df.sparkSession.conf.get("spark.sql.pivotMaxValues"))
        status_rows = self.seen(df).limit(limit + 1).collect()
        if len(status_rows) > limit:
            raise ValueError(
                f"{self.source} has more than {limit} statuses (spark.sql.pivotMaxValues)"
            )
        return tuple(sorted(status for (status,) in status_rows))

    def named_by(self, features: Iterable[str]) -> tuple[str, ...]:
        """Extract the statuses from the count feature names in ``features``, in code point order."""
        pattern = re.compile(f"{re.escape(self.prefix)}(.*){_SUFFIX}", re.DOTALL)
        return tuple(
            sorted(match[1] for match in map(pattern.fullmatch, features) if match)
        )

    def counted_in(self, df: DataFrame) -> tuple[str, ...]:
        """Return the statuses that have a count column in ``df``."""
        return self.named_by(map(feature_name, df.schema))

    def counts(self, statuses: Sequence[str], weight: Column) -> list[Column]:
        """Return aggregates that sum ``weight`` per status; all are null for a group with only null statuses."""
        status_col = self._status()
        has_status = F.count(status_col) > 0
        return [
            self._named(
                F.when(
                    has_status, F.sum(F.when(status_col == status, weight).otherwise(0))
                ),
                status,
            )
            for status in statuses
        ]

    def fill_later_statuses(self, df: DataFrame) -> DataFrame:
        """Backfill a count of 0 in rows written before a status first appeared."""
        statuses = self.counted_in(df)
        if not statuses:
            return df
        fill_value = F.when(F.coalesce(*map(self.column_name, statuses)).isNotNull(), 0)
        filled_cols = {
            self.column_name(s): self._named(
                F.coalesce(self.column_name(s), fill_value), s
            )
            for s in statuses
        }
        return df.withColumns(filled_cols)

    def as_list(self, df: DataFrame) -> Column:
        """Pack the count columns of ``df`` into an array of ``(status, n)`` structs to keep the schema stable."""
        statuses = self.counted_in(df)
        if not statuses:
            return F.lit(None).cast(_LIST_TYPE).alias(self.list_name)
        entries = [
            F.struct(F.lit(s).alias("status"), F.col(self.column_name(s)).alias("n"))
            for s in statuses
        ]
        has_status = F.col(self.column_name(statuses[0])).isNotNull()
        return F.when(has_status, F.array(*entries)).alias(self.list_name)

    def own_counts(self, count: Column) -> Column:
        """Aggregate a group with one row per status into a sparse map from status to ``count``."""
        entry = F.when(self._status().isNotNull(), F.struct(self._status(), count))
        return F.map_from_entries(F.collect_list(entry)).alias(self.list_name)

    def completed(self, df: DataFrame, statuses_df: DataFrame) -> DataFrame:
        """Convert the sparse ``own_counts`` in ``df`` to the ``as_list`` format, zero-filling from ``statuses_df``.

        The query plan does not depend on the statuses, and the status list is no larger than one output row.
        """
        zero_entries = F.sort_array(
            F.collect_list(F.struct(self.source, F.lit(0).cast("bigint")))
        )
        zero_counts = statuses_df.agg(F.map_from_entries(zero_entries)).scalar()
        sparse_counts = F.col(self.list_name)
        dense_counts = F.map_zip_with(
            "_zeros", sparse_counts, lambda _, zero, count: F.coalesce(count, zero)
        )
        counts_array = F.when(
            F.size(sparse_counts) > 0, F.map_entries(dense_counts).cast(_LIST_TYPE)
        )
        return (
            df.withColumn("_zeros", zero_counts)
            .withColumn(self.list_name, counts_array)
            .drop("_zeros")
        )

    def as_rows(self, df: DataFrame, key: str) -> DataFrame:
        """Explode the count arrays in ``df`` into rows of ``key``, ``status``, ``feature_name`` and ``n``."""
        feature_name_col = F.concat(F.lit(self.prefix), "status", F.lit(_SUFFIX)).alias(
            "feature_name"
        )
        exploded_df = df.select(key, F.inline_outer(self.list_name)).dropna(
            subset="status"
        )
        return exploded_df.select(key, "status", feature_name_col, "n")

    def _status(self) -> Column:
        return F.col(self.source).cast("string")

    def _named(self, count: Column, status: str) -> Column:
        return count.alias(
            self.column_name(status), metadata={FEATURE_NAME: self.feature_name(status)}
        )
