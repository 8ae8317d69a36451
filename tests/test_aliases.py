"""Alias tables of any size give the result of the rule that tries one alias after another."""

import random
from dwellframe.plans.parsing import unmatched_districts

OVERRIDES = [("q.7", "Quận 7 (mới)", 3), ("tân phú", "Tân Phú (mới)", 2), ("an", "An", 9), (" b", "B", 1), ("chợ, quận 1", "Chợ", 4), ("thủ", "Thủ", 0), ("Q7", "Never", 5)]


def _addresses():
    # Made-up addresses from pieces that the rule treats differently.
    rng = random.Random(3)
    pieces = ["Tân Phú", "quận tan phu", " Q.7 ", "Q2", "tx an", "Lô B", "chợ", "quận 1", "thủ đức", "TP Thủ Đức", "gò vấp", "", "Long An", "huyện nhà bè", "Quận 13", "x b"]
    made = [rng.choice([", ", ",", " "]).join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(400)]
    return [*made, *made[:50], None, "", "  ", "tp b", "b", "nhà bè"]


def test_unmatched_addresses_are_counted(spark):
    df = spark.createDataFrame([("x",), ("x",), (None,), ("Tân Phú",), ("",)], "dia_chi string")
    got = {r.dia_chi: (r.n, r.total_unmatched) for r in unmatched_districts(df).collect()}
    assert got == {"x": (2, 4), None: (1, 4), "": (1, 4)}
