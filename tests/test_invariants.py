"""Invariants between shapes, and exact rounding over many generated cases."""

from fractions import Fraction

from hypothesis import given, settings
from hypothesis import strategies as st

from faregauge.functions.measures import cents_ratio
from faregauge.operators.hourly import compare_hourly
from faregauge.operators.monthly import monthly_wide, monthly_wide_from_long
from faregauge.plans.batch_layer import BatchLayer
from faregauge.sources.tables import InputFolder
from helpers import bag


def test_wide_from_join_equals_regrouped_long(spark, data_dir, tmp_path):
    for scale in ("sf0.001", "odd"):
        layer = BatchLayer(spark, InputFolder(spark, str(data_dir / scale)), str(tmp_path / scale))
        joined = monthly_wide(compare_hourly(layer.rideshare_hourly(), layer.taxi_hourly()), layer.areas())
        regrouped = monthly_wide_from_long(layer.monthly_long())
        assert joined.columns == regrouped.columns
        assert bag(joined.collect()) == bag(regrouped.collect())


def test_serving_rows_add_up_to_kept_trips(spark, data_dir, tmp_path):
    from faregauge.plans.audit_jobs import serving_reconciliation
    rows = serving_reconciliation(spark, str(data_dir / "odd")).collect()
    assert {r["ridetype"] for r in rows} == {"rideshare", "taxi"} and all(r["matches"] for r in rows)


def _exact_cents(n, d, factor):
    if d == 0:
        return None
    q = Fraction(n * factor, d)
    magnitude = (abs(q.numerator) * 2 + q.denominator) // (2 * q.denominator)
    return (magnitude if q >= 0 else -magnitude) / 100


pairs = st.lists(st.tuples(st.integers(-10**12, 10**12), st.integers(-10**6, 10**6), st.sampled_from([1, 10, 60])),
                 min_size=1, max_size=300)


@settings(max_examples=5, deadline=None)
@given(pairs)
def test_cents_ratio_matches_exact_fractions(spark, rows):
    df = spark.createDataFrame(rows, "n long, d long, f int")
    got = []
    for factor in (1, 10, 60):
        part = df.filter(f"f = {factor}").select("n", "d", cents_ratio("n", "d", factor).alias("r")).collect()
        got += [((r["n"], r["d"], factor), r["r"]) for r in part]
    for (n, d, factor), value in got:
        assert value == _exact_cents(n, d, factor), (n, d, factor)
