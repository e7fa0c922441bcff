"""Affordability, age and external-score features, computed from the application alone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arrears.functions.arithmetic import smoothed_ratio, row_mean, row_stddev, years_ago
from arrears.functions.columns import nan_to_null

_EXTERNAL_SCORE_COLUMNS = ("ext_source_1", "ext_source_2", "ext_source_3")

APPLICATION_INPUTS = (
    "amt_credit",
    "amt_income_total",
    "amt_annuity",
    "amt_goods_price",
    "cnt_fam_members",
    "days_birth",
    "days_employed",
    *_EXTERNAL_SCORE_COLUMNS,
)

# Affordability features: name -> (numerator, denominator).
_RATIOS = {
    "credit_income_ratio": ("amt_credit", "amt_income_total"),
    "annuity_income_ratio": ("amt_annuity", "amt_income_total"),
    "credit_annuity_ratio": ("amt_credit", "amt_annuity"),
    "goods_credit_ratio": ("amt_goods_price", "amt_credit"),
    "income_per_person": ("amt_income_total", "cnt_fam_members"),
}

APPLICATION_FEATURES = (
    *_RATIOS,
    "age_years",
    "employed_years",
    "employed_age_ratio",
    "ext_source_mean",
    "ext_source_min",
    "ext_source_max",
    "ext_source_std",
)


def with_application_features(applications: DataFrame) -> DataFrame:
    """Replace NaN with null in the input columns and append ``APPLICATION_FEATURES``.

    A non-negative ``days_employed`` is a sentinel for "not employed" and yields null employment features.
    """
    age_years = years_ago(F.col("days_birth"))
    employed_years = F.when(
        F.col("days_employed") < 0, years_ago(F.col("days_employed"))
    )
    scores = [F.col(name) for name in _EXTERNAL_SCORE_COLUMNS]
    return nan_to_null(applications).withColumns(
        {
            **{
                name: smoothed_ratio(F.col(numerator), F.col(denominator))
                for name, (numerator, denominator) in _RATIOS.items()
            },
            "age_years": age_years,
            "employed_years": employed_years,
            "employed_age_ratio": smoothed_ratio(employed_years, age_years),
            "ext_source_mean": row_mean(scores),
            "ext_source_min": F.least(*scores),
            "ext_source_max": F.greatest(*scores),
            "ext_source_std": row_stddev(scores),
        }
    )
