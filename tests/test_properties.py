"""Properties over generated rows: exact rounding, order independence, rank counts."""

from __future__ import annotations

from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tillroll.functions.columns import half_even_percent
from tillroll.operators import cleaning
from tillroll.operators.ranking import count_below

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _half_even(part: int, whole: int, decimals: int):
    if whole == 0:
        return None
    scaled = Fraction(100 * part * 10**decimals, whole)
    q, r = divmod(scaled.numerator, scaled.denominator)
    if 2 * r > scaled.denominator or (2 * r == scaled.denominator and q % 2 == 1):
        q += 1
    return q / 10**decimals


@SLOW
@given(st.lists(st.tuples(st.integers(0, 10**9), st.integers(0, 10**9)), min_size=1, max_size=30))
def test_half_even_percent_matches_fractions(spark, pairs):
    rows = [(min(p, w), w) for p, w in pairs]
    df = spark.createDataFrame(rows, "p long, w long")
    got = [r[0] for r in df.select(half_even_percent("p", "w", 2)).collect()]
    assert got == [_half_even(p, w, 2) for p, w in rows]


_RAW = "event_time string, order_id string, product_id string, category_id string, category_code string, brand string, price double, user_id string"
_text = st.sampled_from([None, "", "a", "b", " B ", "UNKNOWN"])
_price = st.sampled_from([None, float("nan"), -1.0, 0.0, 1.5, 2.0, 99.99])
_row = st.tuples(
    st.sampled_from([None, "2021-01-01 00:00:00 UTC", "2021-01-01 00:00:00", "junk"]),
    st.sampled_from([None, "o1", "o2"]),
    st.sampled_from(["p1", "p2"]),
    _text,
    _text,
    _text,
    _price,
    st.sampled_from([None, "u1", "u2"]),
)


@SLOW
@given(st.lists(_row, min_size=1, max_size=40), st.randoms(use_true_random=False))
def test_cleaning_ignores_row_order_and_partitioning(spark, rows, rnd):
    shuffled = list(rows)
    rnd.shuffle(shuffled)
    a = cleaning.clean_transactions(spark.createDataFrame(rows, _RAW)).collect()
    b = cleaning.clean_transactions(spark.createDataFrame(shuffled, _RAW).repartition(3)).collect()
    assert sorted(map(str, a)) == sorted(map(str, b))
    narrow = cleaning.clean_transactions(spark.createDataFrame(rows, _RAW), labels=False).collect()
    assert sorted(map(str, narrow)) == sorted(
        map(str, cleaning.clean_transactions(spark.createDataFrame(rows, _RAW)).select(*cleaning.NARROW_COLUMNS).collect())
    )
    counts = cleaning.stage_counts(spark.createDataFrame(rows, _RAW)).first()
    assert counts["raw"] == len(rows) >= counts["after_missing"] >= counts["after_dedup"] >= counts["clean"] == len(a)


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=40), st.integers(1, 6))
def test_count_below_is_exact(spark, values, buckets):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int")
    got = {r["id"]: r["below"] for r in count_below(df, "v", "below", buckets=buckets).collect()}
    present = [v for v in values if v is not None]
    assert got == {i: (None if v is None else sum(w < v for w in present)) for i, v in enumerate(values)}
