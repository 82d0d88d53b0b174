"""Properties over generated inputs: routing partitions, lookups keep rows, Avro round trips."""

from __future__ import annotations

import json
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ingestflow.functions import signed_remainder
from ingestflow.operators.lookup import enrich, unique_lookup
from ingestflow.operators.routing import route, unrouted
from tests.compare import norm

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
ints32 = st.one_of(st.none(), st.integers(min_value=-(2**31), max_value=2**31 - 1))


@SETTINGS
@given(values=st.lists(ints32, max_size=40), divisor=st.integers(min_value=2, max_value=9))
def test_disjoint_routes_partition_the_input(spark, values, divisor):
    df = spark.createDataFrame([(v,) for v in values], "value int")
    rem = signed_remainder("value", divisor)
    routes = {f"r{k}": rem == k for k in range(-(divisor - 1), divisor)}
    routed = route(df, routes).collect()
    lost = unrouted(df, routes).collect()
    assert len(routed) + len(lost) == len(values)
    assert Counter(r.value for r in lost) == Counter(v for v in values if v is None)
    for r in routed:
        sign = -1 if r.value < 0 else 1
        assert r.tag == f"r{sign * (abs(r.value) % divisor)}"


@SETTINGS
@given(values=st.lists(ints32, max_size=40), keys=st.dictionaries(st.integers(-9, 9), st.one_of(st.none(), st.text(max_size=3)), max_size=8))
def test_lookup_keeps_every_row(spark, values, keys):
    df = spark.createDataFrame([(v,) for v in values], "value int")
    dim = spark.createDataFrame(list(keys.items()), "map_key int, label string")
    out = enrich(df, unique_lookup(dim, "map_key", "label"), signed_remainder("value", 3), "map_key").collect()
    assert len(out) == len(values)
    for r in out:
        k = None if r.value is None else (-1 if r.value < 0 else 1) * (abs(r.value) % 3)
        assert r.label == (keys.get(k) if k is not None else None)


rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(-(2**63), 2**63 - 1)),
        st.one_of(st.none(), st.text(max_size=6)),
        st.one_of(st.none(), st.binary(max_size=6)),
        st.one_of(st.none(), st.lists(st.one_of(st.none(), st.integers(-5, 5)), max_size=3)),
        st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=32)),
    ),
    max_size=20,
)
