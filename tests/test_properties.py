"""Properties of batching and the wire format over generated frames."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pushboard.functions.json_rows import decode_bodies, encode_rows
from pushboard.operators.batching import cut_batches
from pushboard.operators.conform import column_list, conform

ROW = st.tuples(
    st.integers(min_value=-(2**63), max_value=2**63 - 1),
    st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True)),
    st.one_of(st.none(), st.text(max_size=20)),
    st.one_of(st.none(), st.booleans()),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(rows=st.lists(ROW, max_size=40), size=st.integers(min_value=1, max_value=7), lanes=st.integers(1, 3))
def test_batches_round_trip_and_stay_in_bounds(spark, rows, size, lanes):
    keyed = [(i, *r) for i, r in enumerate(rows)]
    df = spark.createDataFrame(keyed, "k long, a long, x double, s string, b boolean")
    batches = cut_batches(encode_rows(df, keep=["k"]), "k", lanes=lanes, batch_size=size).collect()
    per_lane = {}
    for b in batches:
        assert 0 < b["n_rows"] <= size
        per_lane[b["lane"]] = per_lane.get(b["lane"], 0) + b["n_rows"]
    for lane, n in per_lane.items():
        assert len([b for b in batches if b["lane"] == lane]) == math.ceil(n / size)
    assert sum(per_lane.values()) == len(rows)
    stored = spark.createDataFrame([(b["body"],) for b in batches], "body string") if batches else None
    if stored is None:
        return
    decoded = sorted(tuple(r) for r in decode_bodies(stored, column_list(df)).collect())
    want_df = conform(df).withColumn(
        "x", F.when(F.isnan("x") | F.col("x").isin(float("inf"), float("-inf")), None).otherwise(F.col("x"))
    )
    want = sorted(tuple(r) for r in want_df.collect())
    assert decoded == want
