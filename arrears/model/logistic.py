"""A logistic-regression baseline on the raw application columns."""

from functools import reduce
from itertools import accumulate

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrears.concurrency import map_concurrently
from arrears.model.training_set import TrainingSet
from arrears.operators.folds import FOLD, FOLDS
from arrears.schema import APPLICANT_ID, TARGET
from arrears.sources.tables import store
from arrears.sources.workspace import checkpoint, new_temp_path

_MAX_ABS_VALUE = 1e300


def compute_out_of_fold_scores(
    training: TrainingSet, penalty: float = 0.01, max_iterations: int = 50
) -> DataFrame:
    """Return each applicant's id, target, fold and out-of-fold ``score`` from an L2-regularized logistic regression."""
    encoded_df = checkpoint(_encode_features(training))

    def score_fold(fold: int) -> DataFrame:
        estimator = LogisticRegression(
            labelCol=TARGET, regParam=penalty, maxIter=max_iterations, tol=1e-4
        )
        scored_df = estimator.fit(encoded_df.filter(F.col(FOLD) != fold)).transform(
            encoded_df.filter(F.col(FOLD) == fold)
        )
        return scored_df.select(
            APPLICANT_ID,
            TARGET,
            FOLD,
            vector_to_array(F.col("probability"))[1].alias("score"),
        )

    spark = training.rows.sparkSession
    return store(
        reduce(DataFrame.union, map_concurrently(spark, score_fold, FOLDS)),
        new_temp_path(spark, "baseline"),
    )


def _encode_features(training: TrainingSet) -> DataFrame:
    """Encode each row as a ``features`` vector without leaking held-out data into the model.

    Numeric features are log-scaled to limit the effect of outliers and paired with a missing indicator,
    which lets the regression learn its own imputation value. Categorical features are one-hot encoded,
    with missing values as a separate category. A category unseen during fitting keeps a weight of 0.
    """
    df, manifest = training.rows, training.manifest
    numeric, _ = manifest.values(df)
    encoded_numeric = F.concat(
        F.transform(numeric, _signed_log),
        F.transform(numeric, lambda x: x.isNull().cast("double")),
    )
    offsets = list(
        accumulate(
            (len(training.categories[name]) + 1 for name in manifest.categorical),
            initial=0,
        )
    )
    indices = [
        F.coalesce(training.code(name) + 1, F.lit(0)) + offset
        for name, offset in zip(manifest.categorical, offsets)
    ]
    terms = F.array(*indices).cast("array<string>")
    vocabulary = [str(index) for index in range(max(offsets[-1], 1))]
    size_metadata = {"ml_attr": {"num_attrs": 2 * len(manifest.numeric)}}
    stages = [
        CountVectorizerModel.from_vocabulary(
            vocabulary, inputCol="terms", outputCol="categories"
        ),
        VectorAssembler(inputCols=["numbers", "categories"], outputCol="features"),
    ]
    input_df = df.select(
        APPLICANT_ID,
        TARGET,
        FOLD,
        array_to_vector(encoded_numeric).alias("numbers", metadata=size_metadata),
        terms.alias("terms"),
    )
    return (
        PipelineModel(stages)
        .transform(input_df)
        .select(APPLICANT_ID, TARGET, FOLD, "features")
    )


def _signed_log(value: Column) -> Column:
    return F.coalesce(
        F.signum(value) * F.log1p(F.least(F.abs(value), F.lit(_MAX_ABS_VALUE))),
        F.lit(0.0),
    )
