"""Generic operators against brute force on small random tables with NULLs and repeated keys."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skymart import session
from skymart.operators.bands import band_join
from skymart.operators.checks import duplicate_groups
from skymart.operators.dedup import asc_last, keep_first
from skymart.operators.graph import connected_components
from skymart.operators.lookup import lookup

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
keys = st.sampled_from(["a", "b", "c", None])
rows = st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 5)), st.integers(0, 10_000)), max_size=40)


@SETTINGS
@given(data=rows, parts=st.integers(1, 4))
def test_keep_first_matches_brute_force(spark, data, parts):
    data = [(k, v, i) for i, (k, v, _) in enumerate(data)]
    df = spark.createDataFrame(data, "k string, v int, id int").repartition(parts)
    got = {(r.k, r.v, r.id) for r in keep_first(df, ["k"], [asc_last("v"), F.col("id").asc()]).collect()}
    best = {}
    for k, v, i in data:
        rank = (v is None, v if v is not None else 0, i)
        if k not in best or rank < best[k][0]:
            best[k] = (rank, (k, v, i))
    assert got == {row for _, row in best.values()}
    again = keep_first(keep_first(df, ["k"], [asc_last("v"), F.col("id").asc()]), ["k"], [asc_last("v"), F.col("id").asc()])
    assert {(r.k, r.v, r.id) for r in again.collect()} == got


@SETTINGS
@given(data=rows)
def test_lookup_keeps_every_row(spark, data):
    df = spark.createDataFrame(data, "k string, v int, x int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "code string, key string")
    for broadcast in (True, None):
        out = lookup(df, F.col("k"), dim, F.col("code"), F.col("key"), "key", broadcast)
        got = sorted(((r.k, r.v, r.x, r.key) for r in out.collect()), key=repr)
        want = sorted(((k, v, x, {"a": "A", "b": "B"}.get(k)) for k, v, x in data), key=repr)
        assert got == want


@SETTINGS
@given(data=rows)
def test_duplicate_groups_match_counts(spark, data):
    df = spark.createDataFrame(data, "k string, v int, x int")
    got = {(r.k, r.v): r.duplicate_count for r in duplicate_groups(df, [F.col("k"), F.col("v")]).collect()}
    counts = {}
    for k, v, _ in data:
        counts[(k, v)] = counts.get((k, v), 0) + 1
    assert got == {key: n for key, n in counts.items() if n > 1}


times = st.lists(st.tuples(st.sampled_from(["g1", "g2"]), st.integers(0, 600)), max_size=25)


@SETTINGS
@given(left=times, right=times, low=st.integers(-90, 30), span=st.integers(0, 120))
def test_band_join_matches_brute_force(spark, left, right, low, span):
    base = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    lo, hi = low * 60, (low + span) * 60
    a = spark.createDataFrame([(g, i, base + dt.timedelta(minutes=m)) for i, (g, m) in enumerate(left)], "g string, ia int, ta timestamp")
    b = spark.createDataFrame([(g, i, base + dt.timedelta(minutes=m)) for i, (g, m) in enumerate(right)], "g string, ib int, tb timestamp")
    got = sorted((r.ia, r.ib) for r in band_join(a, b, ["g"], "ta", "tb", lo, hi, 1800).collect())
    want = sorted((i, j) for i, (g1, m1) in enumerate(left) for j, (g2, m2) in enumerate(right)
                  if g1 == g2 and lo <= (m2 - m1) * 60 <= hi)
    assert got == want


def test_components_of_long_chains_take_few_steps(spark, monkeypatch):
    """A chain whose nodes are numbered out of order, and a pair: a step for every few nodes would never end."""
    n, steps = 1009, []
    monkeypatch.setattr("skymart.session.stored", lambda df, stored=session.stored: steps.append(1) or stored(df))
    chain = spark.range(n - 1).select((F.col("id") * 353 % n).alias("src"), ((F.col("id") + 1) * 353 % n).alias("dst"))
    pair = spark.createDataFrame([(5001, 5000)], "src long, dst long")
    got = connected_components(spark.range(n).union(spark.range(5000, 5003)).toDF("node"), chain.union(pair))
    assert {(r.component, r["count"]) for r in got.groupBy("component").count().collect()} == {(0, n), (5000, 2), (5002, 1)}
    assert 0 < len(steps) <= 25
