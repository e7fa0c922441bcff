"""Check that jobs on wide tables limit the size of their generated code."""

import re
from dataclasses import replace

from pyspark.sql import functions as F

from arrears.features.manifest import FeatureManifest
from arrears.plans import scoring
from arrears.sources.tables import store
from tests.samples import TOY_BUNDLE, make_applicants, make_history
from tests.support import get_executed_plan


def test_scoring_parity_skips_whole_stage_codegen_for_wide_rows(
    spark, tmp_path, monkeypatch
):
    feature_columns = {f"extra_{i}": F.lit(0.5) for i in range(45)} | {
        "a": F.lit(2.0),
        "c": F.lit("x"),
    }
    tables = {
        "application_new": make_applicants(spark, 1, 1, None).withColumns(
            feature_columns
        ),
        **make_history(spark)._asdict(),
    }
    for name, df in tables.items():
        store(df, f"{tmp_path}/{name}.parquet")
    model = replace(
        TOY_BUNDLE.model, manifest=FeatureManifest(tuple(feature_columns), ("c",))
    )
    replace(TOY_BUNDLE, model=model).save(spark, f"{tmp_path}/bundle")
    plans, original_conf = [], spark.conf.getAll
    monkeypatch.setattr(
        scoring,
        "store",
        lambda df, path: plans.append(get_executed_plan(df)) or store(df, path),
    )

    parity_df = scoring.scoring_parity(spark, str(tmp_path), f"{tmp_path}/bundle")
    assert [row.agrees for row in parity_df.collect()] == [True] * 3
    assert "extra_0" in plans[0] and not re.search(
        r"\*\(\d+\) Project .*extra_0", plans[0]
    )
    assert parity_df.sparkSession is spark and spark.conf.getAll == original_conf
