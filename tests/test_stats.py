"""The distributed exact percentile must equal numpy's linear interpolation, also when the
sketch-and-band refinement path is taken and when ties dominate."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gridpulse.functions.stats import exact_column_quantiles, exact_quantiles
from gridpulse.operators import quality


@pytest.mark.parametrize("band_limit", [50_000, 40, 7])
def test_exact_quantiles_match_numpy(spark, band_limit):
    rng = np.random.default_rng(3)
    values = np.concatenate([rng.normal(100, 30, 3000), np.zeros(1500), rng.integers(0, 5, 500).astype(float)])
    df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "x double").repartition(5)
    qs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.99, 1.0]
    got = exact_quantiles(df, "x", qs, accuracy=200, band_limit=band_limit)
    want = np.percentile(values, [q * 100 for q in qs])
    assert got == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_exact_quantiles_empty_and_single(spark):
    empty = spark.createDataFrame([], "x double")
    assert exact_quantiles(empty, "x", [0.5]) == [None]
    one = spark.createDataFrame([(4.0,)], "x double")
    assert exact_quantiles(one, "x", [0.25, 0.75]) == [4.0, 4.0]


def test_exact_quantiles_of_several_columns(spark):
    """Few values are collected, however many partitions hold them."""
    rows = [(float(i * 7919 % 20_011), float(i % 3) if i % 2 else None, None) for i in range(20_011)]
    df = spark.createDataFrame(rows, "a double, b double, c double").repartition(40)
    got = exact_column_quantiles(df, ["a", "b", "c"], [0.25, 0.5, 0.75], accuracy=500, band_limit=100)
    assert got == {"a": [5002.5, 10_005.0, 15_007.5], "b": [0.0, 1.0, 2.0], "c": [None] * 3}


def test_column_summary_computes_each_table_once(spark):
    computed = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def counted(x):
        computed.add(1)
        return x

    table = spark.range(101).select(counted(F.col("id").cast("double")).alias("a"))
    assert quality.column_summary({"t": table}, {"t": ["a"]}).first()[2:] == (101, 50.0, pytest.approx(29.3001706), 0.0, 25.0, 50.0, 75.0, 100.0)
    assert computed.value == 101
