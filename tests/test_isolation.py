"""The isolation forest: scores without the other columns, and the rows that it removes."""

import numpy as np
from pyspark.sql import functions as F

from dwellframe.ml.isolation import isolation_scores, remove_anomalies


def _rows(spark):
    x = F.when(F.col("id") % 50 == 7, F.lit(40.0)).otherwise((F.col("id") * 37 % 101) / 101.0)
    return spark.range(0, 2000, 1, 4).select("id", F.concat(F.lit("row "), F.col("id")).alias("note"), x.alias("a"), ((F.col("id") * 53 % 97) / 97.0).alias("b"))


def test_scores_travel_without_the_other_columns(spark):
    scored = isolation_scores(_rows(spark), ["a", "b"], n_trees=20)
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert "ArrowEvalPython" in plan and "MapInPandas" not in plan
    values = np.array([r[0] for r in scored.select("anomaly_score").collect()])
    assert len(values) == 2000 and ((values > 0) & (values < 1)).all()


def test_removes_the_rows_that_stand_apart(spark):
    kept = remove_anomalies(_rows(spark), ["a", "b"], 0.02, n_trees=50)
    assert kept.where("a = 40").count() == 0
    assert kept.count() == 1960
