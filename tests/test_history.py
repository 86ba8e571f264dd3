"""The alert history equals screening the records of each day anew."""

import duckdb
import pytest
from ledgerlens.functions.quantiles import interpolated_percentiles_by_day


def test_percentiles_of_a_changing_population(spark):
    """Made-up states that begin and end on random days, with many equal and some far-off values."""
    import random

    pick = random.Random(5)
    states = [(pick.choice([7.0, pick.random() * 100, 10.0 ** pick.randint(3, 9)]), d := pick.randint(1, 9), pick.randint(d + 1, 11)) for _ in range(3000)]
    df = spark.createDataFrame(states, "v double, day bigint, until bigint")
    got = [x for x, in interpolated_percentiles_by_day(df, "v", [0.95], 10)]
    for day in range(1, 11):
        alive = sorted(v for v, a, b in states if a <= day < b)
        at = (len(alive) - 1) * 95 / 100 if alive else 0
        low = int(at)
        assert got[day - 1] == (pytest.approx(alive[low] + (alive[min(low + 1, len(alive) - 1)] - alive[low]) * (at - low)) if alive else None)
