"""Graph algorithms that traverse paths of any length in a logarithmic number of joins.

Each iteration is checkpointed to the shared scratch directory. This truncates the query plan and
lets an iteration survive the loss of the executors that computed the previous one.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.storage.scratch import ScratchDirectory, materialize

RANDOM_PASS_EVERY = 4


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return (node, component) for every node in a two-column DataFrame of undirected edges.

    Uses randomised contraction (Bögeholz, Brand and Todor, ICDE 2020): each node merges into the
    neighbour with the smallest hash, and edges within the resulting groups are dropped. Such an
    iteration shrinks any graph by a constant factor in expectation. Most iterations order by node
    ID instead, which has no such guarantee but collapses a star around a low ID in one step.
    """
    with ScratchDirectory(edge_list.sparkSession) as scratch:
        edges = scratch.keep(edge_list.toDF("a", "b"))
        mappings = []
        for seed in count():
            mappings.append(scratch.keep(_find_min_neighbours(edges, seed)))
            edges = scratch.keep(_contract_edges(edges, mappings[-1]))
            if edges.isEmpty():
                break
        labels = mappings.pop()
        for mapping in reversed(mappings):
            joined = mapping.join(
                labels.toDF("component", "final"), "component", "left"
            )
            labels = joined.select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return materialize(labels)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def build_sort_key(node_col: str) -> Column:
        priority = (
            F.lit(0)
            if (seed + 1) % RANDOM_PASS_EVERY
            else F.xxhash64(F.lit(seed), node_col)
        )
        return F.struct(priority, F.col(node_col).alias("node"))

    sort_keys = map(build_sort_key, "ab")
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), F.least(*sort_keys).alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    relabelled = edges.join(mapping.toDF("a", "x"), "a").join(
        mapping.toDF("b", "y"), "b"
    )
    remaining = relabelled.filter(F.col("x") != F.col("y"))
    return (
        remaining.select(F.least("x", "y"), F.greatest("x", "y"))
        .toDF("a", "b")
        .distinct()
    )


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes reachable from the start nodes, given (node, successor, is_start).

    Each node has at most one successor, and paths may merge or form cycles. Uses pointer
    doubling: each iteration doubles both the distance covered and the length of a `jump`.
    """
    with ScratchDirectory(nodes.sparkSession) as scratch:
        state = scratch.keep(nodes.toDF("node", "jump", "reached"))
        while True:
            targets = (
                state.filter("reached").select(F.col("jump").alias("node")).distinct()
            )
            next_jumps = state.select(
                F.col("node").alias("jump"), F.col("jump").alias("further")
            )
            is_target = F.col("hit").isNotNull()
            state = scratch.keep(
                state.join(next_jumps, "jump", "left")
                .join(targets.withColumn("hit", F.lit(True)), "node", "left")
                .select(
                    "node",
                    F.col("further").alias("jump"),
                    (F.col("reached") | is_target).alias("reached"),
                    (~F.col("reached") & is_target).alias("is_new"),
                )
            )
            if state.filter("is_new").isEmpty():
                return materialize(state.filter("reached").select("node"))
