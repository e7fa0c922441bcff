"""The ordered list of features that a model is trained on and expects at scoring time."""

import sys
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, NumericType, StringType, StructType

from arrears.features.application import APPLICATION_FEATURES, APPLICATION_INPUTS
from arrears.features.history import Statuses, get_profile_columns
from arrears.functions.columns import feature_name, quoted, create_local_dataframe
from arrears.schema import APPLICANT_ID, TARGET


class MissingColumnsError(ValueError):
    """Raised when a table is missing columns that a model requires; ``columns`` lists them in model order."""

    def __init__(self, columns: Sequence[str]) -> None:
        super().__init__(f"the table lacks required columns: {', '.join(columns)}")
        self.columns = list(columns)


@dataclass(frozen=True)
class FeatureManifest:
    """Feature names in model order, and the subset that is categorical (unordered)."""

    features: tuple[str, ...]
    categorical: tuple[str, ...]

    @classmethod
    def of_table(cls, df: DataFrame) -> "FeatureManifest":
        """Infer a manifest from the schema: numeric columns, then strings. Skip the ID, target and other types."""
        fields = [
            field
            for field in df.schema
            if field.name.lower() not in (APPLICANT_ID, TARGET)
        ]
        numeric = [
            feature_name(field)
            for field in fields
            if isinstance(field.dataType, NumericType)
        ]
        categorical = [
            feature_name(field)
            for field in fields
            if isinstance(field.dataType, StringType)
        ]
        return cls((*numeric, *categorical), tuple(categorical))

    @classmethod
    def of_applications(
        cls, applications: DataFrame, statuses: Statuses
    ) -> "FeatureManifest":
        """Infer the manifest of the feature table for ``applications`` without building the table."""
        base = cls.of_table(applications)
        return cls(
            (
                *base.numeric,
                *get_profile_columns(statuses),
                *APPLICATION_FEATURES,
                *base.categorical,
            ),
            base.categorical,
        )

    @cached_property
    def numeric(self) -> tuple[str, ...]:
        """The non-categorical features, in model order."""
        return tuple(name for name in self.features if name not in self.categorical)

    @property
    def statuses(self) -> Statuses:
        """The statuses that have a count feature."""
        return Statuses.named_by(self.features)

    def without(self, excluded: Container[str]) -> "FeatureManifest":
        """Return a manifest without the ``excluded`` features, preserving order."""
        features = tuple(name for name in self.features if name not in excluded)
        return FeatureManifest(
            features, tuple(name for name in self.categorical if name not in excluded)
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Return the manifest as a DataFrame of ``feature_name``, 1-based ``position`` and ``is_categorical``."""
        rows = [
            {
                "feature_name": name,
                "position": position,
                "is_categorical": name in self.categorical,
            }
            for position, name in enumerate(self.features, start=1)
        ]
        return create_local_dataframe(
            spark, rows, "feature_name string, position int, is_categorical boolean"
        )

    def check_applications(self, applications: DataFrame) -> None:
        """Raise ``MissingColumnsError`` if the raw applications lack columns needed to build the features."""
        available = {
            *applications.columns,
            *get_profile_columns(self.statuses),
            *APPLICATION_FEATURES,
        }
        missing = [name for name in self.features if name not in available]
        present_or_reported = {
            name.lower() for name in (*applications.columns, *missing)
        }
        missing += [
            name
            for name in (APPLICANT_ID, *APPLICATION_INPUTS)
            if name not in present_or_reported
        ]
        if missing:
            raise MissingColumnsError(missing)

    def values(self, df: DataFrame) -> tuple[Column, Column]:
        """Return two array columns holding each row's numeric and categorical feature values."""
        columns = self._columns_in(df)
        numeric = map(columns.get, self.numeric)
        categorical = map(columns.get, self.categorical)
        return _array_of(numeric, "double"), _array_of(categorical, "string")

    def payload(self, df: DataFrame) -> Column:
        """Serialise each row's features as the JSON record of a scoring request, including null fields."""
        columns = self._columns_in(df)
        record_schema = StructType()
        for name in self.features:
            record_schema.add(
                name, StringType() if name in self.categorical else DoubleType()
            )
        values_sql = ", ".join(
            column if name in self.categorical else _replace_non_finite(column)
            for name, column in columns.items()
        )
        return F.to_json(
            F.expr(f"struct({values_sql})").cast(record_schema),
            {"ignoreNullFields": "false"},
        )

    def _columns_in(self, df: DataFrame) -> dict[str, str]:
        """Map features to quoted column names. Matching is case-sensitive, as two features may differ only by case."""
        columns = {feature_name(field): quoted(field.name) for field in df.schema}
        if missing := [name for name in self.features if name not in columns]:
            raise MissingColumnsError(missing)
        return {name: columns[name] for name in self.features}


def _array_of(columns: Iterable[str], element_type: str) -> Column:
    elements_sql = ", ".join(f"cast({name} AS {element_type})" for name in columns)
    return F.expr(f"cast(array({elements_sql}) AS array<{element_type}>)")


def _replace_non_finite(column: str) -> str:
    """Return SQL that replaces NaN with null and clamps infinities to the finite double range.

    JSON supports neither NaN nor infinity, and the replacements take the same branch at any tree split.
    """
    value = f"cast({column} AS double)"
    max_double = f"{sys.float_info.max}D"
    return f"if(abs({value}) > {max_double}, nanvl(signum({value}), NULL) * {max_double}, {value})"
