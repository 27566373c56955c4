"""Operators on small hand-built inputs, including a key that holds a third of all rows."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from stratum.operators import graph
from stratum.operators.ranking import global_row_number, top_k_per_group, top_per_group
from stratum.session import IterationStore


def _members(spark, rows):
    return spark.createDataFrame(rows, "n string, g string")


def test_components_and_distances_on_a_chain(spark):
    # a-b share t1, b-c share t2, c-d share t3; e is alone on t4; f and g share t5
    m = _members(spark, [("a", "t1"), ("b", "t1"), ("b", "t2"), ("c", "t2"), ("c", "t3"), ("d", "t3"),
                         ("e", "t4"), ("f", "t5"), ("g", "t5"), ("a", "t1")])
    comp = {r.n: r.component for r in graph.connected_components(m).collect()}
    assert comp == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "f", "g": "f"}
    dist = {r.n: r.distance for r in graph.bipartite_distances(m, "a").collect()}
    assert dist == {"a": 0, "b": 1, "c": 2, "d": 3}
    assert graph.bipartite_distances(m, "zz").count() == 0


def test_components_only_connect_the_smallest_nodes_of_groups(spark, monkeypatch):
    # made-up graph: five people share each of six titles, and "b0" links the first three titles
    rows = [(f"{p}{t}", f"t{t}") for t in range(6) for p in "cdefg"] + [("b0", f"t{t}") for t in range(3)]
    links, connect = [], graph.link_components
    monkeypatch.setattr(graph, "link_components", lambda e: links.append(e.count()) or connect(e))
    comp = {r.n: r.component for r in graph.connected_components(_members(spark, [*rows, ("a9", "t0"), ("a9", "t8")])).collect()}
    assert comp == {n: "a9" if g in ("t0", "t1", "t2", "t8") else f"c{g[1]}" for n, g in [*rows, ("a9", "t8")]}
    assert links == [2]


def test_distances_leave_out_what_was_reached(spark, monkeypatch):
    # made-up graph: 20 people on the first title of a chain of five
    rows = [(f"p{i}", "t0") for i in range(20)] + [(f"p{i}", f"t{t}") for t in range(1, 5) for i in (20 + t, 19 + t if t > 1 else 0)]
    read, pin = [], IterationStore.pin
    monkeypatch.setattr(IterationStore, "pin", lambda s, df, **k: read.append((df.columns, df.count())) or pin(s, df, **k))
    dist = {r.n: r.distance for r in graph.bipartite_distances(_members(spark, rows), "p1").collect()}
    assert dist == {"p1": 0, **{f"p{i}": 1 for i in range(20) if i != 1}, "p21": 2, "p22": 3, "p23": 4, "p24": 5}
    assert [n for columns, n in read if "g" in columns] == [28, 28, 8, 6, 4, 2, 0]


def test_core_numbers_triangle_with_tail(spark):
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("c", "d")], "a string, b string")
    edges = graph.both_directions(pairs)
    nodes = spark.createDataFrame([("a",), ("b",), ("c",), ("d",), ("e",)], "n string")
    cores = {r.n: r.core for r in graph.core_numbers(edges, nodes).collect()}
    assert cores == {"a": 2, "b": 2, "c": 2, "d": 1, "e": 0}


def test_core_numbers_follow_few_changes_along_a_path(spark):
    # made-up graph: the values of a path fall from its ends inwards while 20 separate pairs stay as they are
    pairs = [(i, i + 1) for i in range(1, 8)] + [(i, i + 1) for i in range(100, 140, 2)] + [(200, 201), (200, 202), (201, 202)]
    edges = graph.both_directions(spark.createDataFrame(pairs, "a int, b int"))
    cores = {r.n: r.core for r in graph.core_numbers(edges, edges.select(F.col("src").alias("n")).distinct()).collect()}
    assert cores == {n: 2 if n >= 200 else 1 for pair in pairs for n in pair}


def test_rounds_leave_the_lists_of_neighbours_in_place(spark, monkeypatch):
    monkeypatch.setattr(graph, "LIST", 10)
    edges = spark.createDataFrame([(0, i) for i in range(1, 101)] + [(i, 0) for i in range(1, 101)], "src int, dst int")
    store = IterationStore(spark, "lists")
    lists = graph.neighbour_lists(edges, store)
    assert lists.where("n = 0").count() > 5
    sent = graph._sent(lists, spark.range(101).select(F.col("id").cast("int").alias("n"), F.lit(1).alias("v")))
    assert sent.where("n = 0").count() == sent.where("n > 0").count() == 100
    # only the values are exchanged
    assert sent._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    store.drop()
    assert not [t for t in spark.catalog.listTables("default") if t.name.startswith("lists_")]


def test_only_edges_in_triangles_are_joined_to_common_neighbours(spark):
    # made-up edges: 1 points to 40 nodes, of which only 2 and 3 are linked
    edges = spark.createDataFrame([(1, i) for i in range(2, 42)] + [(2, 3)], "src int, dst int")
    assert [tuple(r) for r in graph.common_neighbours(edges).collect()] == [(1, 2, [3])]


def test_triangles_of_two_that_share_an_edge(spark):
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c"), ("b", "d"), ("c", "d"), ("d", "e")], "a string, b string")
    found = {r.n: (r.neighbours, r.triangles) for r in graph.triangle_counts(pairs).collect()}
    assert found == {"a": (2, 1), "b": (3, 2), "c": (3, 2), "d": (3, 1), "e": (1, 0)}


def test_pagerank_star_with_isolated_node(spark):
    pairs = spark.createDataFrame([("hub", x) for x in "pqrs"], "a string, b string")
    nodes = spark.createDataFrame([(x,) for x in ["hub", "p", "q", "r", "s", "lone"]], "n string")
    scores = {r.n: r.score for r in graph.pagerank(graph.both_directions(pairs), nodes, tolerance=1e-4).collect()}
    assert abs(sum(scores.values()) - 1) < 1e-9
    assert scores["hub"] > scores["p"] > scores["lone"] > 0
    assert abs(scores["p"] - scores["s"]) < 1e-12


def test_shared_group_counts_with_repeats(spark):
    m = _members(spark, [("a", "t1"), ("b", "t1"), ("a", "t2"), ("b", "t2"), ("c", "t2"), ("b", "t1")])
    got = {(r.a, r.b): r.shared for r in graph.shared_group_counts(m.distinct(), 2).collect()}
    assert got == {("a", "b"): 2}


def test_global_row_number_with_a_hot_value(spark):
    # a third of all rows share one count
    df = spark.range(3000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50).alias("c"),
        F.format_string("id%05d", "id").alias("k"),
    )
    order = [F.col("c").desc(), F.col("k").asc()]
    got = {(r.k, r.n) for r in global_row_number(df, order, "n", partitions=8).collect()}
    want = {(r.k, r.n) for r in df.withColumn("n", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want


def test_top_per_group_breaks_ties_by_value(spark):
    df = spark.createDataFrame(
        [("p", "Drama", 2), ("p", "Comedy", 2), ("p", "Action", 1), ("q", "War", 1), ("r", None, 3)],
        "k string, v string, s long",
    )
    got = {r.k: (r.v, r.s) for r in top_per_group(df, "k", "v", "s").collect()}
    assert got == {"p": ("Comedy", 2), "q": ("War", 1), "r": (None, 3)}


def test_top_k_per_group_hot_group(spark):
    df = spark.range(10000).select(
        F.when(F.col("id") < 9000, F.lit("hot")).otherwise(F.lit("cold")).alias("g"), F.col("id").alias("v")
    )
    got = top_k_per_group(df, ["g"], [F.col("v").desc()], 3).collect()
    assert sorted((r.g, r.v, r.rank) for r in got) == [
        ("cold", 9997, 3), ("cold", 9998, 2), ("cold", 9999, 1), ("hot", 8997, 3), ("hot", 8998, 2), ("hot", 8999, 1)
    ]
