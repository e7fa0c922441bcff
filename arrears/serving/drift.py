"""Data drift detection using the population stability index (PSI) per feature between training and live data.

Both datasets have ``numeric_values`` and ``categorical_values`` in manifest order. Each feature has a bin for
missing values. Numeric features also have ten bins bounded by their training deciles, while categorical
features have one bin per training category and one for all unseen categories.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from arrears.features.manifest import FeatureManifest
from arrears.functions.columns import typed_literal
from arrears.operators.running import (
    estimate_quantile_bounds,
    with_range_bucket,
    with_running_totals,
)
from arrears.sources.files import read_json, write_document
from arrears.sources.tables import store
from arrears.sources.workspace import checkpoint

_NUMERIC_BINS = 10
_EDGE_TOLERANCE = 1e-7
_MIN_SHARE = 1e-4

_BINS_FILE, _COUNTS = "bins.json", "counts"
_BIN_KEY = ["feature_name", "is_missing", "bin"]


@dataclass(frozen=True)
class DriftBaseline:
    """The feature manifest, numeric bin edges, and training row count ``n`` per bin."""

    manifest: FeatureManifest
    edges: list[list[float]]
    counts: DataFrame

    @classmethod
    def create(
        cls, train_df: DataFrame, manifest: FeatureManifest, baseline_dir: str
    ) -> "DriftBaseline":
        """Bin the training data and save the baseline to ``baseline_dir``."""
        spark = train_df.sparkSession
        edges = _compute_deciles(train_df, len(manifest.numeric))
        store(_count_by_bin(train_df, manifest, edges), f"{baseline_dir}/{_COUNTS}")
        # JSON cannot represent infinity, so serialize the edges as strings.
        bin_config = {
            "features": manifest.features,
            "categorical": manifest.categorical,
        }
        write_document(
            spark,
            f"{baseline_dir}/{_BINS_FILE}",
            bin_config
            | {"edges": [list(map(repr, feature_edges)) for feature_edges in edges]},
        )
        return cls.load(spark, baseline_dir)

    @classmethod
    def load(cls, spark: SparkSession, baseline_dir: str) -> "DriftBaseline":
        """Load a baseline from ``baseline_dir`` without reading the training data."""
        bin_config = read_json(spark, f"{baseline_dir}/{_BINS_FILE}")
        manifest = FeatureManifest(
            tuple(bin_config["features"]), tuple(bin_config["categorical"])
        )
        edges = [
            list(map(float, feature_edges)) for feature_edges in bin_config["edges"]
        ]
        return cls(manifest, edges, spark.read.parquet(f"{baseline_dir}/{_COUNTS}"))

    def compare(self, live_df: DataFrame) -> DataFrame:
        """Return both datasets' row and missing counts per feature, plus ``psi`` (null if either is empty)."""
        bin_counts = {
            "train": self.counts,
            "live": checkpoint(_count_by_bin(live_df, self.manifest, self.edges)),
        }
        n_features = len(self.manifest.features)
        totals = {
            dataset: (counts.agg(F.sum("n")).first()[0] or 0) // n_features
            for dataset, counts in bin_counts.items()
        }
        train_df, live_df = (
            counts.withColumnRenamed("n", dataset)
            for dataset, counts in bin_counts.items()
        )

        is_unseen = (
            F.col("feature_name").isin(*self.manifest.categorical)
            & F.col("train").isNull()
        )
        bins = train_df.join(live_df, _BIN_KEY, "full").withColumn(
            "bin", F.when(~is_unseen, F.col("bin"))
        )
        bins = bins.groupBy(*_BIN_KEY).agg(
            *[F.sum(dataset).alias(dataset) for dataset in bin_counts]
        )
        train_share, live_share = (
            F.greatest(F.try_divide(dataset, F.lit(totals[dataset])), F.lit(_MIN_SHARE))
            for dataset in bin_counts
        )
        metrics = bins.groupBy("feature_name").agg(
            *[
                F.sum(F.when(F.col("is_missing"), F.col(dataset))).alias(dataset)
                for dataset in bin_counts
            ],
            F.sum((live_share - train_share) * F.log(live_share / train_share)).alias(
                "psi"
            ),
        )
        return (
            self.manifest.as_table(live_df.sparkSession)
            .join(metrics, "feature_name", "left")
            .select(
                "feature_name",
                *[
                    F.lit(total).cast("bigint").alias(f"n_{dataset}")
                    for dataset, total in totals.items()
                ],
                *[
                    F.coalesce(dataset, F.lit(0)).alias(f"n_{dataset}_missing")
                    for dataset in bin_counts
                ],
                F.when(F.lit(all(totals.values())), F.col("psi")).alias("psi"),
            )
        )


def _compute_deciles(df: DataFrame, n_features: int) -> list[list[float]]:
    """Compute exact deciles for each numeric feature using cumulative counts partitioned by value range."""
    values = (
        df.select(F.posexplode("numeric_values").alias("position", "value"))
        .filter(~F.isnan("value"))
        .dropna()
    )
    counts = checkpoint(
        values.groupBy("position", "value").agg(F.count("*").alias("n"))
    )
    bucketed = with_range_bucket(
        counts, "value", estimate_quantile_bounds(counts, "value")
    )
    ranked = with_running_totals(
        bucketed, {"rank": F.col("n")}, ["value"], by=["position"]
    )

    def contains_decile(decile: Column) -> Column:
        scaled_rank = decile * F.col("rank_overall")
        return ((F.col("rank") - F.col("n")) * _NUMERIC_BINS < scaled_rank) & (
            scaled_rank <= F.col("rank") * _NUMERIC_BINS
        )

    deciles = F.explode(
        F.filter(F.sequence(F.lit(1), F.lit(_NUMERIC_BINS - 1)), contains_decile)
    )
    edges: list[list[float]] = [[] for _ in range(n_features)]
    for position, _, value in sorted(
        ranked.select("position", deciles, "value").collect()
    ):
        edges[position].append(value)
    return edges


def _count_by_bin(
    df: DataFrame, manifest: FeatureManifest, edges: list[list[float]]
) -> DataFrame:
    def assign_numeric_bin(value: Column, feature_edges: Column) -> Column:
        bin_index = F.size(
            F.filter(
                feature_edges,
                lambda edge: (value > edge) & (value - edge > _EDGE_TOLERANCE),
            )
        )
        return F.when(value.isNotNull() & ~F.isnan(value), bin_index.cast("string"))

    numeric_bins = F.zip_with(
        "numeric_values",
        typed_literal(edges, "array<array<double>>"),
        assign_numeric_bin,
    )
    bins = df.select(
        F.posexplode(F.concat(numeric_bins, "categorical_values")).alias(
            "position", "bin"
        )
    )
    return (
        bins.groupBy("position", "bin")
        .count()
        .select(
            typed_literal(manifest.numeric + manifest.categorical, "array<string>")[
                F.col("position")
            ].alias("feature_name"),
            F.col("bin").isNull().alias("is_missing"),
            F.coalesce("bin", F.lit("")).alias("bin"),
            F.col("count").alias("n"),
        )
    )
