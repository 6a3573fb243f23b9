"""Graph traversal and connected components, using a logarithmic number of joins.

Each iteration is materialized to scratch space, which truncates lineage and limits recomputation
after an executor failure to one iteration.
"""

from collections.abc import Callable
from functools import partial, reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bargain_radar.operators.hot_keys import lookup_join, salted_join
from bargain_radar.sources.scratch import is_small, materialize_measuring

# Edges are rebroadcast on every iteration, and compress too well to rely on file size alone.
MAX_BROADCAST_NODES = 50_000


def _plan_joins(
    edges: DataFrame, num_nodes: int, iteration: int
) -> list[Callable[..., DataFrame]]:
    """Return the join functions to apply in the next iteration.

    Small graphs use broadcast joins, which need no shuffle, so they run more joins per iteration
    as the chains turn out to be longer.
    """
    if num_nodes <= MAX_BROADCAST_NODES and is_small(edges):
        return [lookup_join] * min(2 + 3 * iteration, 8)
    return [partial(salted_join, always_shuffle=True)]


def find_terminal_nodes(edges: DataFrame) -> DataFrame:
    """Follow (`node`, `target`) edges from each node to a terminal node, whose target is null.

    Every target must also be a node. Returns `node`, `end` and `hops`; the last two are null for
    nodes that lead into a cycle. Uses pointer jumping: each iteration at least doubles the
    distance covered.
    """
    is_terminal = F.col("target").isNull()
    state = edges.select(
        "node",
        F.coalesce("target", "node").alias("end"),
        (~is_terminal).cast("bigint").alias("hops"),
        is_terminal.alias("done"),
    )
    is_done = F.col("done")
    next_columns = (
        "node",
        "end",
        (F.col("covered") + F.col("hops")).alias("hops"),
        "done",
    )
    counts = F.struct(F.count("*"), F.count_if(~is_done))
    prev_num_pending = None
    for iteration in count():
        state, (num_nodes, num_pending) = materialize_measuring(state, counts)
        # Distances to a terminal node are contiguous, so no progress means only cycles remain.
        if num_pending in (0, prev_num_pending):
            break
        prev_num_pending = num_pending
        lookup = state.withColumnRenamed("node", "via")
        pending = state.filter(~is_done)
        for join in _plan_joins(lookup, num_nodes, iteration):
            probe = pending.selectExpr("node", "end as via", "hops as covered")
            pending = join(probe, lookup, ["via"], ["node"]).select(*next_columns)
        state = state.filter(is_done).unionByName(pending)
    result_columns = (
        F.when(is_done, F.col(name)).alias(name) for name in ("end", "hops")
    )
    return state.select("node", *result_columns)


def traverse_from(edges: DataFrame, start: str, max_steps: int) -> DataFrame:
    """Return the path from `start` along (`node`, `target`) edges, with a 1-based `step_no`.

    Every target must also be a node. Traversal stops at a null target, before revisiting a node,
    or after `max_steps` nodes. Each iteration at least doubles the known path and the edge stride.
    """
    is_start = F.col("node") == start
    state = edges.select(
        "node", "target", F.when(is_start, 1).cast("bigint").alias("step_no")
    )
    step_no = F.col("step_no")
    jump = F.col("jump")
    target = F.col("target")
    next_columns = (
        "step_no",
        F.array_append("path", target).alias("path"),
        target.alias("node"),
    )
    counts = F.struct(F.count("*"), F.count(step_no))
    stride = 1
    for iteration in count():
        state, (num_nodes, num_visited) = materialize_measuring(state, counts)
        if num_visited < stride or stride >= max_steps:
            return state.filter(step_no <= max_steps).select("node", "step_no")
        lookup = state.drop("step_no")
        joins = _plan_joins(state, num_nodes, iteration)
        paths = state.withColumn("path", F.array("node"))
        for join in joins:
            paths = join(
                paths.select(*next_columns), lookup, ["node"], ["path"], "left"
            )
        state = (
            paths.select(
                "step_no", "target", F.posexplode("path").alias("jump", "node")
            )
            .filter((jump == 0) | (step_no.isNotNull() & F.col("node").isNotNull()))
            .groupBy("node")
            .agg(
                F.max(F.when(jump == 0, target)).alias("target"),
                F.min(step_no + jump.cast("bigint") * stride).alias("step_no"),
            )
        )
        stride *= len(joins) + 1


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected (`a`, `b`) edges with the smallest node in its component.

    Returns `node` and `label`. In each iteration, every node takes its smallest neighbour as its
    parent if that neighbour is smaller, and the resulting trees are contracted to their roots.
    The node count at least halves every two iterations.
    """
    parent_edges = []
    while True:
        oriented = edges.select(
            F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
        )
        edges, num_edges = materialize_measuring(
            oriented.filter("a != b").distinct(), F.count("*")
        )
        if not num_edges:
            break
        roots = _find_roots(
            edges.select(F.col("a").alias("node"), F.col("b").alias("target"))
        )
        parent_edges.append(
            roots.select("node", F.nullif("label", "node").alias("target"))
        )
        for endpoint, other_endpoint in ("ab", "ba"):
            labels = roots.select(F.col("node").alias(endpoint), "label")
            relabelled = lookup_join(edges, labels, [endpoint], [other_endpoint])
            edges = relabelled.select(F.col("label").alias(endpoint), other_endpoint)
    if not parent_edges:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("label"))
    return _find_roots(reduce(DataFrame.unionByName, parent_edges))


def _find_roots(edges: DataFrame) -> DataFrame:
    """Label each endpoint of (`node`, `target`) edges with its root, following smallest targets."""
    targets = edges.select(F.col("target").alias("node")).dropna()
    parent_edges = (
        edges.unionByName(targets, allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("target").alias("target"))
    )
    return find_terminal_nodes(parent_edges).select("node", F.col("end").alias("label"))
