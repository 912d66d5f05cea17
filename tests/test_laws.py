"""Queries without an exact answer, checked against brute force or their stated error bounds."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from skymart import jobs, oracles
from tests.compare import duck


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


def test_delay_quantiles_within_rank_bound(spark, sf_mid, con):
    rows = jobs.delay_quantiles_approx(spark, sf_mid).collect()
    delays = defaultdict(list)
    for airport, d in con.sql(f"SELECT departure_airport_iata, departure_delay_minutes FROM ({oracles.sql('physical_wide')}) "
                              "WHERE departure_delay_minutes IS NOT NULL").fetchall():
        delays[airport].append(d)
    assert {r.departure_airport_iata for r in rows} == set(delays)
    for r in rows:
        values = sorted(delays[r.departure_airport_iata])
        n = len(values)
        assert r.reported_delays == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (r, q)
            assert min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1), (r, q, values)


def test_distinct_listings_within_error(spark, sf_mid, con):
    est = {(r.departure_airport_iata, r.flight_date): r.approx_listings
           for r in jobs.distinct_listings_approx(spark, sf_mid).collect()}
    exact = {(a, d): n for a, d, n in con.sql(
        f"SELECT departure_airport_iata, flight_date, count(DISTINCT coalesce(flight_icao, flight_iata)) "
        f"FROM ({oracles.sql('stg_flights')}) WHERE flight_date IS NOT NULL AND departure_airport_iata IS NOT NULL "
        "GROUP BY ALL").fetchall()}
    assert set(est) == set(exact)
    good = sum(1 for k, n in exact.items() if abs(est[k] - n) <= max(0.05 * n, 2))
    assert good >= 0.99 * len(exact)


def test_heavy_hitter_bounds(spark, sf_small, odd_dir):
    for data_dir in (sf_small, odd_dir):
        con = duck(data_dir)
        counts = dict(((a, b), n) for a, b, n in con.sql(
            f"SELECT departure_airport_iata, arrival_airport_iata, count(*) FROM ({oracles.sql('stg_flights')}) "
            "GROUP BY ALL").fetchall())
        total = sum(counts.values())
        got = {(r.departure_airport_iata, r.arrival_airport_iata): r.est_rows
               for r in jobs.heavy_hitter_routes_approx(spark, data_dir).collect()}
        for route, n in counts.items():
            if n > 0.01 * total:
                assert route in got
            if n <= 0.005 * total:
                assert route not in got
        for route, e in got.items():
            assert counts[route] <= e <= counts[route] + 0.001 * total


def test_stratified_sample_laws(spark, odd_dir):
    con = duck(odd_dir)
    units = defaultdict(set)
    for ep, day, rid in con.sql("SELECT source_endpoint, CAST(ingestion_timestamp AT TIME ZONE 'UTC' AS DATE), raw_id "
                                "FROM raw_flights").fetchall():
        units[(ep, day)].add(rid)
    first = jobs.stratified_record_sample(spark, odd_dir).collect()
    second = jobs.stratified_record_sample(spark, odd_dir).collect()
    assert sorted(first) == sorted(second)
    ids = [r.raw_id for r in first]
    assert len(ids) == len(set(ids))
    per = Counter((r.source_endpoint, r.sample_day) for r in first)
    for stratum, members in units.items():
        assert per[stratum] == min(5, len(members))
    for r in first:
        assert r.raw_id in units[(r.source_endpoint, r.sample_day)]


def test_hub_rank_matches_power_iteration(spark, sf_small, con=None):
    con = duck(sf_small)
    edges = con.sql(f"SELECT departure_airport_iata, arrival_airport_iata, count(*) FROM ({oracles.sql('physical_wide')}) "
                    "GROUP BY ALL").fetchall()
    nodes = sorted({a for a, _, _ in edges} | {b for _, b, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for a, b, w in edges:
        m[idx[b], idx[a]] += w
    out = m.sum(axis=0)
    rank = np.full(n, 1.0 / n)
    for _ in range(10_000):
        flow = np.where(out > 0, rank / np.where(out > 0, out, 1), 0.0)
        new = 0.15 / n + 0.85 * (m @ flow + rank[out == 0].sum() / n)
        if np.abs(new - rank).max() <= 1e-13:
            rank = new
            break
        rank = new
    got = {r.airport_iata: (r.rank, r.position) for r in jobs.airport_hub_rank(spark, sf_small).collect()}
    assert set(got) == set(nodes)
    assert math.isclose(sum(v for v, _ in got.values()), 1.0, abs_tol=1e-9)
    for node in nodes:
        assert abs(got[node][0] - rank[idx[node]]) < 1e-8
    positions = sorted(got.items(), key=lambda kv: kv[1][1])
    assert [p for _, (_, p) in positions] == list(range(1, n + 1))


def test_airline_clusters_match_union_find(spark, odd_dir):
    con = duck(odd_dir)
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def node(prefix, code):
        code = (code or "").strip().upper()
        return prefix + code if code else None

    for iata, icao, cs_iata, cs_icao in con.sql(
            f"SELECT airline_iata, airline_icao, codeshare_airline_iata, codeshare_airline_icao "
            f"FROM ({oracles.sql('stg_flights')})").fetchall():
        for a, b in ((node("IATA:", iata), node("ICAO:", icao)), (node("IATA:", cs_iata), node("ICAO:", cs_icao))):
            for x in (a, b):
                if x is not None:
                    parent.setdefault(x, x)
            if a is not None and b is not None:
                ra, rb = find(a), find(b)
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for x in parent:
        groups[find(x)].append(x)
    expected = {x: (min(g), len(g)) for g in groups.values() for x in g}
    got = {r.node: (r.cluster_id, r.cluster_size) for r in jobs.airline_code_clusters(spark, odd_dir).collect()}
    assert got == expected
