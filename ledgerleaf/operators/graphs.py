"""Iterative graph algorithms.

Each iteration materializes its result, which truncates the lineage and survives executor loss.
The convergence metric is collected during that write, so it needs no extra pass. Joins run on
materialized tables, so Spark can choose a broadcast join from their actual sizes. Skewed keys, such
as high-degree nodes or the roots of very large trees, are split into slices.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from ledgerleaf.operators.joins import fits_broadcast
from ledgerleaf.operators.skew import SLICE_COL, Slices, salted_join, skew_join
from ledgerleaf.workspace import materialize, materialize_with_metrics, release

MIN_TIMESTAMP = -(2**63)

_HOPS_PER_LAYOUT = 8


def find_roots(parents: DataFrame) -> DataFrame:
    """Find each node's root by following ``node`` to ``parent`` links to any depth.

    Returns the ``root`` and the number of ``hops`` for each input node. A node with no input row is
    a root. If a path enters a cycle, the root is the cycle's smallest node and ``hops`` is null.

    Uses pointer jumping, which doubles the distance covered in each iteration. To detect cycles,
    each node tracks the smallest node on its path so far (``least``) and on the second half of that
    path (``far_least``). If the next segment has the same minimum, that node was visited twice, so
    the whole cycle has been traversed.
    """
    parent = col("parent")
    state = parents.select(
        "node",
        parent.alias("root"),
        lit(1).cast("long").alias("hops"),
        parent.alias("least"),
        parent.alias("far_least"),
        lit(False).alias("done"),
    )
    state, metrics = materialize_with_metrics(state, pending=count("*"))

    ancestor, done = col("ahead"), col("done")
    in_cycle = ~ancestor["done"] & (ancestor["least"] == col("far_least"))
    root = when(in_cycle, col("far_least")).otherwise(
        coalesce(ancestor["root"], "root")
    )
    hops = when(ancestor.isNull(), col("hops")).when(
        ~in_cycle, col("hops") + ancestor["hops"]
    )
    next_columns = [
        col("node"),
        root.alias("root"),
        hops.alias("hops"),
        least("least", ancestor["least"]).alias("least"),
        ancestor["least"].alias("far_least"),
        (ancestor.isNull() | ancestor["done"] | in_cycle).alias("done"),
    ]
    while metrics["pending"]:
        ancestors = state.selectExpr(
            "node AS root", "struct(root, hops, least, done) AS ahead"
        )
        joined = salted_join(
            state.filter(~done), ancestors, ["root"], metrics["pending"], "left"
        )
        next_state, metrics = materialize_with_metrics(
            joined.select(*next_columns).unionByName(state.filter(done)),
            pending=count_if(~done),
        )
        release(state)
        state = next_state
    return state.select("node", "root", "hops")


def _relabel(df: DataFrame, slices: Slices, roots: DataFrame) -> DataFrame:
    """Replace each node in the key column of ``slices`` with its root."""
    (column,) = slices.keys
    labels = roots.select(col("node").alias(column), col("root").alias("_label"))
    joined = skew_join(df, labels, slices, "left")
    return joined.withColumn(column, coalesce("_label", column)).select(*df.columns)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the smallest node in its connected component, as ``root``.

    ``edges`` holds undirected edges between ``a`` and ``b``. Root nodes have no row in the result.
    Each iteration links every node to its smallest neighbour and contracts the resulting trees to
    their roots, which at least halves the graph every two iterations.
    """
    labels = edges.select(col("a").alias("node"), col("b").alias("root")).filter(
        lit(False)
    )
    to_release, max_labels = [], 0
    while True:
        oriented = edges.filter(col("a") != col("b")).select(
            greatest("a", "b").alias("a"), least("a", "b").alias("b")
        )
        edges, metrics = materialize_with_metrics(oriented.distinct(), edges=count("*"))
        release(*to_release)
        to_release = [edges]
        if not metrics["edges"]:
            release(edges)
            return labels
        parents = edges.groupBy(col("a").alias("node")).agg(F.min("b").alias("parent"))
        roots = find_roots(parents).drop("hops")
        root_slices = Slices.fit(labels, ["root"], ["node"], max_labels)
        labels = _relabel(labels, root_slices, roots).unionByName(roots)
        max_labels = max(max_labels, metrics["edges"])
        # Slice by a hash of the original endpoints, since relabelling one creates many duplicates.
        hashed = edges = edges.withColumn("_edge", xxhash64("a", "b"))
        for endpoint in ("a", "b"):
            edges = _relabel(
                edges,
                Slices.fit(hashed, [endpoint], ["_edge"], metrics["edges"]),
                roots,
            )


def earliest_arrivals(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the earliest ``moment`` each ``node`` is reachable from any ``node`` in ``sources``.

    Each edge runs from ``src`` to ``dst`` at ``moment``, a 64-bit integer timestamp. Timestamps
    must strictly increase along a path. Source nodes are excluded from the result.

    Runs one hop per edge of the longest optimal path, writing only the arrivals that improve. Every
    few hops, edges that can no longer improve their destination are pruned and the rest are
    repartitioned. A hop therefore shuffles no edges and reads no arrivals from before that pruning.
    """
    initial = sources.select("node", lit(MIN_TIMESTAMP).alias("arrival"))
    frontier, metrics = materialize_with_metrics(initial, nodes=count("*"))
    frontier_size = metrics["nodes"]
    arrivals = frontier
    arrival_batches = []
    to_release = []
    edges = edges.filter(col("src") != col("dst"))
    cannot_improve = (col("dst") == col("node")) & (col("moment") >= col("arrival"))
    while frontier_size:
        candidate_edges = edges.join(arrivals, cannot_improve, "left_anti")
        edges, metrics = materialize_with_metrics(candidate_edges, edges=count("*"))
        release(*to_release)
        slices = Slices.fit(edges, ["src"], ["dst", "moment"], metrics["edges"])
        frontiers = [frontier]
        with _cache_edges_by_source(slices.assign(edges), slices) as cached_edges:
            while frontier_size and len(frontiers) <= _HOPS_PER_LAYOUT:
                frontier, frontier_size = _relax_edges(
                    cached_edges, slices, frontiers, frontier_size
                )
                frontiers.append(frontier)
        arrivals = materialize(_merge_earliest_arrivals(frontiers))
        arrival_batches.append(arrivals)
        to_release = [edges, *frontiers[:-1]]
    release(frontier, *to_release)
    all_arrivals = _merge_earliest_arrivals([initial.limit(0), *arrival_batches])
    return all_arrivals.filter(col("arrival") > MIN_TIMESTAMP).toDF("node", "moment")


def _merge_earliest_arrivals(dfs: Sequence[DataFrame]) -> DataFrame:
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("node")
        .agg(F.min("arrival").alias("arrival"))
    )


def _relax_edges(
    edges: DataFrame, slices: Slices, frontiers: Sequence[DataFrame], frontier_size: int
) -> tuple[DataFrame, int]:
    """Expand the last frontier; return the arrivals that improve on all frontiers, with a count."""
    sources = slices.replicate(frontiers[-1].withColumnRenamed("node", "src"))
    if fits_broadcast(edges.sparkSession, frontier_size + slices.hot_slice_count):
        sources = broadcast(sources)
    candidates = edges.join(sources, _layout(slices)).filter("moment > arrival")
    known_arrivals = reduce(DataFrame.union, frontiers)
    improved = (
        candidates.selectExpr("dst AS node", "moment")
        .unionByName(known_arrivals, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("moment").alias("arrival"), F.min("arrival").alias("known"))
        .filter("known IS NULL OR arrival < known")
    )
    frontier, metrics = materialize_with_metrics(
        improved.drop("known"), nodes=count("*")
    )
    return frontier, metrics["nodes"]


def _layout(slices: Slices) -> list[str]:
    return ["src", SLICE_COL] if slices.any_hot else ["src"]


@contextmanager
def _cache_edges_by_source(edges: DataFrame, slices: Slices) -> Iterator[DataFrame]:
    """Cache edges partitioned by source, so they are shuffled once rather than in every join."""
    cached = (
        edges.repartition(*_layout(slices))
        .sortWithinPartitions(*_layout(slices))
        .persist()
    )
    try:
        cached.count()  # Spark only knows a cache's partitioning once it is populated.
        yield cached
    finally:
        cached.unpersist()


def page_rank(edges: DataFrame, iterations: int, damping: float) -> DataFrame:
    """Compute the PageRank ``score`` and ``in_degree`` of each ``node``.

    ``edges`` has one ``weight`` per distinct ``src`` and ``dst`` pair. A score is the rank
    ``received`` over incoming edges plus a uniform ``base``. The base redistributes the rank lost
    to damping and dangling nodes, so it can be derived from a single sum.
    """
    edges, edge_metrics = materialize_with_metrics(edges, edges=count("*"))
    endpoints = edges.selectExpr(
        "stack(2, src, weight, 0L, dst, 0L, 1L) AS (node, out_weight, in_degree)"
    )
    nodes = endpoints.groupBy("node").agg(
        *(F.sum(name).alias(name) for name in ("out_weight", "in_degree"))
    )
    nodes, metrics = materialize_with_metrics(nodes, nodes=count("*"))
    node_count = max(metrics["nodes"], 1)

    slices = Slices.fit(edges, ["src"], ["dst"], edge_metrics["edges"])
    out_weights = nodes.select(col("node").alias("src"), "out_weight")
    share = (col("weight") / col("out_weight") * damping).alias("share")
    transitions = skew_join(edges, out_weights, slices).select(
        *_layout(slices), "dst", share
    )

    received = coalesce("received", lit(0.0))
    inflow = nodes.select("node", lit(0.0).alias("received"))
    base = 1 / node_count
    to_release = []
    with _cache_edges_by_source(transitions, slices) as cached_edges:
        for _ in range(iterations):
            scores = slices.replicate(inflow.withColumnRenamed("node", "src"))
            contributions = cached_edges.join(scores, _layout(slices), "left")
            inflow = contributions.groupBy(col("dst").alias("node")).agg(
                F.sum((received + base) * col("share")).alias("received")
            )
            inflow, metrics = materialize_with_metrics(inflow, passed=F.sum("received"))
            release(*to_release)
            base, to_release = (1 - (metrics["passed"] or 0)) / node_count, [inflow]
    return nodes.join(inflow, "node", "left").select(
        "node", (received + base).alias("score"), "in_degree"
    )
