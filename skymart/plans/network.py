"""The route network and airline identity as graphs: hub rank, reachability and airline code clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skymart.operators import graph
from skymart.plans.reports import ROUTE


def airport_hub_rank(wide: DataFrame, damping: float = 0.85, tolerance: float = 1e-10) -> DataFrame:
    """PageRank of airports on the route graph of physical flights, weighted by flights per route."""
    edges = wide.groupBy(*ROUTE).agg(F.count(F.lit(1)).cast("double").alias("weight")).select(
        F.col("departure_airport_iata").alias("src"), F.col("arrival_airport_iata").alias("dst"), "weight")
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    ranks = graph.pagerank(nodes, edges, damping, tolerance)
    order = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return ranks.select(F.col("node").alias("airport_iata"), "rank",
                        F.row_number().over(order).alias("position"))


def busiest_origin(wide: DataFrame) -> DataFrame:
    """The airport with the most departures, the smallest code on ties, as a one-row (node) DataFrame."""
    departures = wide.groupBy("departure_airport_iata").agg(F.count(F.lit(1)).alias("departures"))
    top = departures.orderBy(F.col("departures").desc(), F.col("departure_airport_iata").asc()).limit(1)
    return top.select(F.col("departure_airport_iata").alias("node"))


def route_reachability(wide: DataFrame) -> DataFrame:
    """Fewest legs from the busiest departure airport to every airport reachable along routes."""
    edges = wide.select(F.col("departure_airport_iata").alias("src"), F.col("arrival_airport_iata").alias("dst"))
    levels = graph.bfs_levels(edges, busiest_origin(wide))
    return levels.select(F.col("node").alias("airport_iata"), F.col("level").cast("int").alias("legs"))


def _node(prefix: str, code: Column) -> Column:
    cleaned = F.upper(F.trim(code))
    return F.when(cleaned != "", F.concat(F.lit(prefix), cleaned))


def airline_code_clusters(stg: DataFrame) -> DataFrame:
    """Airline identity: IATA and ICAO codes seen together (any case) grouped into connected components."""
    pairs = [
        stg.select(_node("IATA:", F.col(iata)).alias("src"), _node("ICAO:", F.col(icao)).alias("dst"))
        for iata, icao in (("airline_iata", "airline_icao"), ("codeshare_airline_iata", "codeshare_airline_icao"))
    ]
    seen = reduce(DataFrame.unionByName, pairs).distinct()
    nodes = (seen.select(F.col("src").alias("node")).unionByName(seen.select(F.col("dst").alias("node")))
             .filter(F.col("node").isNotNull()).distinct())
    edges = seen.filter(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = graph.connected_components(nodes, edges)
    size = F.count(F.lit(1)).over(Window.partitionBy("component"))
    return labels.select("node", F.col("component").alias("cluster_id"), size.alias("cluster_size"))
