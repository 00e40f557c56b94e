"""The report's rounding: nearer of floor and ceil in double arithmetic, exact ties to the even digit."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from batterbox.functions.rounding import pct, round_nearest


def python_round(x: float, digits: int) -> float:
    p = 10.0**digits
    lo_units = math.floor(x * p)
    lo, hi = lo_units / p, math.ceil(x * p) / p
    if x - lo < hi - x:
        return lo
    if hi - x < x - lo:
        return hi
    return lo if lo_units % 2 == 0 else hi


def test_known_cases(spark):
    rows = [(1, 16), (1, 80), (43, 80), (49, 80)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = [r[0] for r in df.select(round_nearest(F.col("n") / F.col("d"), 3)).collect()]
    assert got == [0.062, 0.013, 0.537, 0.613]


def test_percentages_and_zero_denominators(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (2, 0), (1, 8)], "n long, d long")
    got = [tuple(r) for r in df.select(pct(F.col("n"), F.col("d")), pct(F.col("n"), F.col("d"), on_zero=0.0)).collect()]
    assert got == [(33.3, 33.3), (None, 0.0), (None, 0.0), (12.5, 12.5)]


@settings(max_examples=1, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 400), st.integers(1, 400)), min_size=50, max_size=200))
def test_matches_python_rule_on_fractions(spark, pairs):
    pairs = [(min(n, d), d) for n, d in pairs]
    df = spark.createDataFrame(pairs, "n long, d long")
    got = df.select("n", "d", round_nearest(F.col("n") / F.col("d"), 3).alias("r")).collect()
    for row in got:
        assert row["r"] == python_round(row["n"] / row["d"], 3)


def test_all_small_fractions(spark):
    df = spark.range(0, 401).withColumnRenamed("id", "n").crossJoin(spark.range(1, 401).withColumnRenamed("id", "d"))
    fractions = df.filter(F.col("n") <= F.col("d"))
    got = fractions.select("n", "d", round_nearest(F.col("n") / F.col("d"), 3).alias("r")).toPandas()
    bad = [(n, d) for n, d, r in got.itertuples(index=False) if r != python_round(n / d, 3)]
    assert len(got) == 80600 and not bad
