import numpy as np
from pyspark.sql import functions as F
from dwellframe.operators.features import encode_labels
from dwellframe.operators.stats import vif


def test_codes_of_a_column_with_many_values(spark):
    df = spark.range(14_000).select("id", F.when(F.col("id") > 0, F.concat(F.lit(" d"), F.col("id") % 7000)).alias("joined"))
    got = {r["id"]: r["joined"] for r in encode_labels(df, ["joined"]).collect()}
    texts = {i: f"d{i % 7000}" if i else "nan" for i in range(14_000)}
    codes = {v: k for k, v in enumerate(sorted(set(texts.values())))}
    assert got == {i: codes[t] for i, t in texts.items()}


def test_collinear_features_leave_the_others_finite(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(300, 3))
    rows = [(float(a), float(2 * a + 1), float(b), float(b + c)) for a, b, c in x]
    got = {r["feature"]: r["vif"] for r in vif(spark.createDataFrame(rows, "a double, b double, c double, d double"), list("abcd")).collect()}
    assert got["a"] == got["b"] == float("inf")
    m = np.corrcoef(np.array(rows)[:, [0, 2, 3]], rowvar=False)
    assert np.isclose(got["c"], np.linalg.inv(m)[1, 1]) and np.isclose(got["d"], np.linalg.inv(m)[2, 2])
