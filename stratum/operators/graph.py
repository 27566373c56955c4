"""Graph algorithms over DataFrames of edges, iterated as Spark jobs.

The co-credit network links two people when they share a title.  Where an algorithm only
needs reachability (components, distances) it runs on the bipartite person-title graph, so
the quadratic list of person pairs per title is never built.  Algorithms that need each
person's distinct neighbours (PageRank, core numbers, label propagation) run on the
projected edge list, which is computed once and stored as lists of neighbours.

Every iteration is a handful of joins and grouped aggregates; a hot person (one id holding
a large share of credits) is handled by partial aggregation and adaptive skew-join
splitting rather than by one task.  Iteration state is written as Parquet tables in the
session's checkpoint folder, so lineage stays short, lost executors recompute only one step
and size estimates stay those of real files.
Convergence checks bring single numbers to the driver, never rows.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from stratum.operators.ranking import global_row_number, top_per_group
from stratum.operators.skew import join_lookup
from stratum.session import IterationStore

log = logging.getLogger(__name__)

#: Neighbours in one row of a stored list, about.
LIST = 10_000
#: Core numbers are followed node by node once fewer than one node in so many changes.
FEW = 8
#: Neighbours' values that a task holds at a time, about.
TASK_ROWS = 500_000


def _stores(df: DataFrame, job: str, *names: str) -> list[IterationStore]:
    """One iteration store per state variable of ``job``."""
    return [IterationStore(df.sparkSession, f"{job}-{n}") for n in names]


def incidence(df: DataFrame, node: str, group: str) -> DataFrame:
    """Distinct (node, group) memberships with both present, renamed to (n, g)."""
    return (
        df.select(F.col(node).alias("n"), F.col(group).alias("g"))
        .where(F.col("n").isNotNull() & F.col("g").isNotNull())
        .distinct()
    )


def shared_group_counts(members: DataFrame, min_shared: int = 1) -> DataFrame:
    """(a, b, shared): pairs of nodes with a < b and the number of groups they share.

    Pairs come from joining memberships on the group.  For ``min_shared`` >= 2, nodes in
    fewer than ``min_shared`` groups and groups left with one such node are dropped first;
    neither can be part of a qualifying pair, and skipping them removes most pairs.
    """
    m = members
    if min_shared >= 2:
        busy = m.groupBy("n").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= min_shared)
        m = m.join(busy.select("n"), "n", "left_semi")
        crowded = m.groupBy("g").agg(F.count(F.lit(1)).alias("k")).where(F.col("k") >= 2)
        m = m.join(crowded.select("g"), "g", "left_semi")
    left = m.select(F.col("n").alias("a"), "g")
    right = m.select(F.col("n").alias("b"), "g")
    pairs = left.join(right, "g").where(F.col("a") < F.col("b"))
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"))
    return counts.where(F.col("shared") >= min_shared) if min_shared > 1 else counts


def both_directions(pairs: DataFrame) -> DataFrame:
    """Undirected pairs (a, b, ...) as directed edges (src, dst, ...) both ways."""
    extra = [c for c in pairs.columns if c not in ("a", "b")]
    forward = pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"), *extra)
    backward = pairs.select(F.col("b").alias("src"), F.col("a").alias("dst"), *extra)
    return forward.unionByName(backward)


def common_neighbours(edges: DataFrame) -> DataFrame:
    """(src, dst, common): edges with the later nodes that both ends point to, if there are any.

    ``edges`` are distinct and point from a smaller to a larger number.  Each node's list of targets is cut
    at the edge it goes along, so one row per edge is sent, not one per pair of neighbours.
    """
    lists = IterationStore(edges.sparkSession, "neighbours").pin(
        edges.groupBy("src").agg(F.array_sort(F.collect_list("dst")).alias("targets"))
    )
    places = lists.where(F.size("targets") > 1).select("src", "targets", F.posexplode("targets").alias("place", "dst"))
    later = places.where(F.col("place") < F.size("targets") - 1).select(
        "src", "dst", F.slice("targets", F.col("place") + 2, F.size("targets")).alias("later")
    )
    met = later.join(lists.select(F.col("src").alias("dst"), F.col("targets").alias("of_dst")), "dst")
    return met.select("src", "dst", F.array_intersect("later", "of_dst").alias("common")).where(F.size("common") > 0)


def triangle_counts(pairs: DataFrame) -> DataFrame:
    """(n, neighbours, triangles) of every node of the undirected edges (a, b) with a < b.

    Nodes are numbered by their neighbours, fewest first, and edges point to the larger number.  No node
    then has more than about the square root of twice the edges pointing away from it, so comparing
    those finds every triangle once, at its least connected corner, without pairing the neighbours of a hub.
    """
    store = IterationStore(pairs.sparkSession, "triangles")
    edges = store.pin(pairs.select("a", "b"))
    ends = edges.select(F.col("a").alias("n")).unionByName(edges.select(F.col("b").alias("n")))
    degrees = ends.groupBy("n").agg(F.count(F.lit(1)).alias("neighbours"))
    nodes = store.pin(global_row_number(degrees, [F.col("neighbours"), F.col("n")], "number"), keep_previous=True)
    with_a = join_lookup(edges, nodes.select(F.col("n").alias("a"), F.col("number").alias("a_number")), "a").drop("a")
    both = join_lookup(with_a, nodes.select(F.col("n").alias("b"), F.col("number").alias("b_number")), "b")
    pointed = both.select(F.least("a_number", "b_number").alias("src"), F.greatest("a_number", "b_number").alias("dst"))
    # the first two corners of an edge are in all of its triangles, each common neighbour in one
    corner = F.struct(F.col("src").alias("number"), F.size("common").alias("k")), F.struct(F.col("dst").alias("number"), F.size("common").alias("k"))
    others = F.transform("common", lambda n: F.struct(n.alias("number"), F.lit(1).alias("k")))
    corners = common_neighbours(pointed).select(F.inline(F.concat(F.array(*corner), others)))
    counts = corners.groupBy("number").agg(F.sum("k").alias("triangles"))
    return nodes.join(counts, "number", "left").select("n", "neighbours", F.coalesce("triangles", F.lit(0)).alias("triangles"))


def link_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of the links (a, b); ``root`` is the smallest id reachable.

    Each round moves every link to the lowest known neighbours of its ends, which turns chains
    into stars and roughly halves their length, until nothing changes.  The lowest neighbours
    are written out before the join on them, so Spark can split the rows of a popular root.
    """
    stars, lows = _stores(links, "components", "links", "lowest")
    edges = stars.pin(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        lowest = lows.pin(edges.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("low")))
        raised = edges.join(lowest, "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        best = raised.groupBy("a").agg(F.min("b").alias("low"))
        moved = raised.join(best, "a").select(
            F.explode(F.array(F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("e")
        )
        edges = stars.pin(moved.select("e.a", "e.b").where("a <> b").distinct())
    lows.drop()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def connected_components(members: DataFrame) -> DataFrame:
    """(n, component): the smallest node id (text order) reachable through shared groups.

    Each group is replaced by its smallest node, and each node by the smallest of those it meets.  All
    memberships are read for that only; what is left to connect are the smallest nodes of the groups
    that share a node.  Repeated memberships change nothing.
    """
    m_store, p_store, c_store = _stores(members, "components", "members", "parents", "labels")
    low = F.min("n").over(Window.partitionBy("g"))
    m = m_store.pin(members.select("n", low.alias("low")))
    # written out before the joins, so Spark can split the rows of a node in very many groups
    parents = p_store.pin(m.groupBy("n").agg(F.min("low").alias("parent")))
    links = m.join(parents, "n").where(F.col("low") != F.col("parent"))
    roots = link_components(links.select(F.col("low").alias("a"), F.col("parent").alias("b")))
    found = join_lookup(parents, roots.withColumnRenamed("node", "parent"), "parent", "left")
    labels = c_store.pin(found.select("n", F.coalesce("root", "parent").alias("component")))
    m_store.drop()
    p_store.drop()
    return labels


def bipartite_distances(members: DataFrame, source: str) -> DataFrame:
    """(n, distance): fewest node-to-node steps (through a shared group) from ``source``.

    Breadth-first search over a shrinking graph: once a group is reached, its memberships are left out of
    later rounds.  So a node of an earlier round never comes up again, and repeated memberships change
    nothing.  An absent source gives an empty result.
    """
    m_store, v_store = _stores(members, "distances", "members", "visited")
    rest = m_store.pin(members.select("n", "g"))
    frontier = v_store.pin(rest.where(F.col("n") == source).select("n", F.lit(0).alias("distance")).distinct())
    distance = 0
    while not frontier.isEmpty():
        distance += 1
        groups = rest.join(frontier, "n", "left_semi").select("g", F.lit(True).alias("met")).distinct()
        marked = m_store.pin(rest.join(groups, "g", "left"))
        rest = marked.where(F.col("met").isNull()).select("n", "g")
        reached = marked.where("met").select("n", F.lit(distance).alias("distance")).distinct()
        frontier = v_store.pin(reached.join(frontier, "n", "left_anti"), keep_previous=True)
    m_store.drop()
    return members.sparkSession.read.parquet(*v_store.written)


def neighbour_lists(edges: DataFrame, store: IterationStore) -> DataFrame:
    """(n, neighbours): the targets of each node of ``edges`` (src, dst), kept in ``store``.

    A node with very many neighbours has several rows of about ``LIST`` each.  The rows are stored by
    node, so a round of an algorithm moves the values of nodes and what they send, never the edges.
    """
    e_store = IterationStore(edges.sparkSession, "edges")
    e = e_store.pin(edges.select("src", "dst"))
    degree = e.groupBy("src").agg(F.count(F.lit(1)).alias("degree"))
    hubs = degree.where(F.col("degree") > LIST).select("src", F.ceil(F.col("degree") / LIST).alias("pieces"))
    piece = F.pmod(F.xxhash64("dst"), F.coalesce("pieces", F.lit(1)))
    rows = e.join(F.broadcast(hubs), "src", "left").groupBy(F.col("src").alias("n"), piece.alias("piece"))
    lists = store.pin_by_key(rows.agg(F.collect_list("dst").alias("neighbours")).drop("piece"), "n")
    e_store.drop()
    return lists


def _degrees(lists: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """(n, name): the number of neighbours of each of ``nodes``, 0 without any."""
    degree = lists.groupBy("n").agg(F.sum(F.size("neighbours")).alias(name))
    return nodes.select("n").join(degree, "n", "left").fillna(0, [name])


def _sent(lists: DataFrame, values: DataFrame) -> DataFrame:
    """(n, ...): the columns of ``values``, one row per node ``n``, as each neighbour receives them."""
    others = [c for c in values.columns if c != "n"]
    return lists.join(values.hint("shuffle_hash"), "n").select(F.explode("neighbours").alias("n"), *others)


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-5,
    max_iterations: int = 200,
) -> DataFrame:
    """(n, score): PageRank of a directed edge list (src, dst) over ``nodes`` (column n).

    Uniform teleport; nodes without out-edges spread their score over all nodes.  Iterates
    until the largest relative score change is below ``tolerance``; the distance left to the
    stationary vector is then about ``tolerance * damping / (1 - damping)`` relative.
    """
    e_store, r_store = _stores(edges, "pagerank", "edges", "ranks")
    lists = neighbour_lists(edges, e_store)
    total = nodes.count()
    ranks = r_store.pin(_degrees(lists, nodes, "deg").withColumn("score", F.lit(1.0 / total)))
    dangling = ranks.agg(F.sum(F.when(F.col("deg") == 0, F.col("score")))).first()[0] or 0.0
    for _ in range(max_iterations):
        share = ranks.where(F.col("deg") > 0).select("n", (F.col("score") / F.col("deg")).alias("w"))
        received = _sent(lists, share).groupBy("n").agg(F.sum("w").alias("in_w"))
        base = (1.0 - damping) / total + damping * dangling / total
        ranks = r_store.pin(
            ranks.join(received, "n", "left").select(
                "n", "deg", (F.lit(base) + F.lit(damping) * F.coalesce(F.col("in_w"), F.lit(0.0))).alias("score"),
                F.col("score").alias("old"),
            )
        )
        # one pass over the new scores gives both the convergence test and the next dangling mass
        check = ranks.agg(
            F.max(F.abs(F.col("score") - F.col("old")) / F.col("score")).alias("delta"),
            F.sum(F.when(F.col("deg") == 0, F.col("score"))).alias("dangling"),
        ).first()
        dangling = check["dangling"] or 0.0
        ranks = ranks.drop("old")
        if check["delta"] is not None and check["delta"] < tolerance:
            break
    else:
        log.warning("PageRank changed by more than %g after %d rounds", tolerance, max_iterations)
    e_store.drop()
    r_store.release_all_but_last()
    return ranks.select("n", "score")


def _h_index(received: DataFrame, parts: int) -> DataFrame:
    """(n, new_h): the largest h such that ``n`` has h rows with a value ``h`` of at least h.

    All rows of a node meet in one of ``parts`` tasks, which holds its rows as arrays.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema)
        if not rows.num_rows:
            return
        nodes = rows.column("n").combine_chunks().dictionary_encode()
        n, h = nodes.indices.to_numpy(), rows.column("h").to_numpy()
        order = np.lexsort((-h, n))
        n, h = n[order], h[order]
        first = np.flatnonzero(np.diff(n, prepend=-1))
        place = np.arange(1, len(n) + 1) - np.repeat(first, np.diff(first, append=len(n)))
        best = np.maximum.reduceat(np.minimum(h, place), first)
        yield pa.RecordBatch.from_arrays([nodes.dictionary, pa.array(best)], ["n", "new_h"])

    kind = received.schema["n"].dataType
    schema = pa.schema([("n", to_arrow_type(kind)), ("h", pa.int64())])
    return received.select("n", "h").repartition(parts, "n").mapInArrow(index, f"n {kind.simpleString()}, new_h long")


def core_numbers(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """(n, core): k-core number of each node of an undirected graph given both ways.

    Iterates the neighbourhood h-index: starting from the degree, a node's value becomes
    the largest h such that h neighbours have a value of at least h; the fixed point is the
    core number.  Values only fall, and a node's can only fall after that of a neighbour fell below it.  Once
    few values change, a round therefore reads the neighbours of such nodes only.
    """
    e_store, h_store = _stores(edges, "cores", "edges", "values")
    lists = neighbour_lists(edges, e_store)
    h = h_store.pin(_degrees(lists, nodes, "h").withColumn("old", F.col("h")))
    total = changed = h.count()
    parts = 1 + (h.agg(F.sum("h")).first()[0] or 0) // TASK_ROWS
    while changed:
        values = h.select("n", "h")
        if changed * FEW > total:
            received = _sent(lists, values)
        else:
            fell = h.where(F.col("h") < F.col("old")).select("n", F.col("h").alias("to"), F.col("old").alias("from"))
            below = (F.col("to") < F.col("h")) & (F.col("h") <= F.col("from"))
            touched = _sent(lists, fell).join(values, "n").where(below).select("n").distinct()
            asked = lists.join(touched, "n", "left_semi").select("n", F.explode("neighbours").alias("other"))
            received = asked.join(values.withColumnRenamed("n", "other"), "other").select("n", "h")
        h = h_store.pin(
            values.join(_h_index(received, parts), "n", "left")
            .select("n", F.coalesce("new_h", "h").alias("h"), F.col("h").alias("old"))
        )
        changed = h.where(F.col("h") < F.col("old")).count()
    e_store.drop()
    h_store.release_all_but_last()
    return h.select("n", F.col("h").cast("int").alias("core"))


def label_propagation(edges: DataFrame, nodes: DataFrame, max_iterations: int = 10) -> DataFrame:
    """(n, label): community labels by synchronous label propagation.

    Every node starts with its own id and repeatedly adopts the label most common among its
    neighbours (ties to the smallest label); nodes without neighbours keep their own.  Stops
    when no label changes or after ``max_iterations`` rounds.
    """
    e_store, l_store = _stores(edges, "communities", "edges", "labels")
    lists = neighbour_lists(edges, e_store)
    labels = l_store.pin(nodes.select("n", F.col("n").alias("label")))
    for _ in range(max_iterations):
        votes = _sent(lists, labels).groupBy("n", "label").agg(F.count(F.lit(1)).alias("votes"))
        best = top_per_group(votes, "n", "label", "votes", "new_label", "votes")
        new = l_store.pin(
            labels.join(best, "n", "left").select(
                "n", F.coalesce("new_label", "label").alias("new_label"), "label"
            )
        )
        changed = new.where(F.col("new_label") != F.col("label")).count()
        labels = new.select("n", F.col("new_label").alias("label"))
        if changed == 0:
            break
    else:
        log.warning("%d labels still changed in round %d of label propagation", changed, max_iterations)
    e_store.drop()
    l_store.release_all_but_last()
    return labels
