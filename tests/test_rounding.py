"""Exact half-up rates and means against Python's decimal arithmetic on generated inputs."""

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from airlake.functions.rounding import mean_half_up, pct_half_up

counts = st.lists(
    st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)).map(lambda t: (min(t), max(t))),
    min_size=1, max_size=40,
)
sums = st.lists(
    st.tuples(st.integers(-(10**15), 10**15), st.integers(1, 10**7)), min_size=1, max_size=40,
)


@settings(max_examples=5, deadline=None)
@given(counts)
def test_rates_round_half_up_exactly(spark, pairs):
    # The last three round wrongly if the quotient is cut at six decimals first.
    pairs = pairs + [(1, 32), (0, 0), (1, 8), (3, 3)]
    pairs += [(150, 3_000_001), (16_667_501, 50_000_003), (793_649_950, 999_999_937)]
    df = spark.createDataFrame(pairs, "part long, whole long")
    got = [r[0] for r in df.select(pct_half_up(F.col("part"), F.col("whole"))).collect()]
    want = [
        (Decimal(100 * p) / Decimal(w)).quantize(Decimal("0.01"), ROUND_HALF_UP) if w else Decimal("0.00")
        for p, w in pairs
    ]
    assert got == want


@settings(max_examples=5, deadline=None)
@given(sums)
def test_means_round_half_up_exactly(spark, pairs):
    pairs = pairs + [(15_050_000, 1), (-15_050_000, 1), (20_080_000, 2)]
    rows = [(Decimal(s).scaleb(-6), n) for s, n in pairs]
    df = spark.createDataFrame(rows, "total decimal(28,6), n long")
    got = [r[0] for r in df.select(mean_half_up(F.col("total"), F.col("n"))).collect()]
    want = [float((t / Decimal(n)).quantize(Decimal("0.1"), ROUND_HALF_UP)) for t, n in rows]
    assert got == want
