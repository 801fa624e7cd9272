"""Iterative graph algorithms built from joins and aggregations.

Every pass is materialized, so losing an executor requires recomputing only one pass.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    greatest,
    least,
    lit,
    min_by,
    stack,
    when,
    xxhash64,
)

from tillhouse.functions.kernels import component_leaders
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.sources.scratch import materialize, materialize_with_count

STEPS_PER_PASS = 5

# Maximum number of scores (two numbers each) to broadcast. Broadcasting avoids shuffling the edges at every step.
MAX_BROADCAST_SCORES = 1_000_000


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge `(a, b)` into one `(node, neighbour)` row per direction, keeping any other columns."""
    return edges.select(
        stack(lit(2), "a", "b", "b", "a").alias("node", "neighbour"), "*"
    ).drop("a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of the undirected edges `(a, b)` with its `component`, the id of a representative node.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the lowest-hash node it is
    connected to within any single batch of edges, which covers at least its neighbours. Each pass shrinks the graph
    by at least a constant fraction, so even a long chain converges in a few passes.
    """
    mappings = []
    for seed in count():
        # This hash is injective on a single 64-bit value, so ranks are unique.
        ranked = edges.select(
            "a",
            "b",
            *(
                xxhash64(lit(seed), endpoint).alias(f"rank_{endpoint}")
                for endpoint in "ab"
            ),
        )
        candidates = ranked.mapInArrow(component_leaders, "node bigint, leader bigint")
        representative = min_by("leader", xxhash64(lit(seed), "leader"))
        mapping = materialize(
            candidates.groupBy("node").agg(representative.alias("into"))
        )
        mappings.append(mapping)
        relabelled = edges.join(mapping.toDF("a", "new_a"), "a").join(
            mapping.toDF("b", "new_b"), "b"
        )
        contracted = relabelled.select(
            least("new_a", "new_b").alias("a"), greatest("new_a", "new_b").alias("b")
        )
        edges, edge_count = materialize_with_count(
            contracted.where("a != b").distinct()
        )
        if not edge_count:
            break

    components = mappings.pop().toDF("node", "component")
    for mapping in reversed(mappings):
        joined = mapping.join(components.toDF("into", "component"), "into", "left")
        components = joined.select(
            "node", coalesce("component", "into").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-8,
    max_broadcast: int = MAX_BROADCAST_SCORES,
) -> DataFrame:
    """Compute the PageRank `score` of each `node` from materialized edges `(source, target, weight)`.

    Scores sum to 1, with an L1 error below `tolerance`. With more than `max_broadcast` nodes, scores are joined to
    the edges with a shuffle instead of a broadcast.
    """
    nodes, node_count = materialize_with_count(nodes)
    if not node_count:
        return nodes.withColumn("score", lit(0.0))
    transitions = materialize(_build_transitions(nodes, node_count, edges, damping))

    def propagate(scores: DataFrame) -> DataFrame:
        sources = scores.selectExpr("node AS source", "share")
        contributions = join_null_safe(
            transitions,
            broadcast(sources) if node_count <= max_broadcast else sources,
            ["source"],
        )
        return contributions.groupBy(col("target").alias("node")).agg(
            expr("coalesce(sum(share * chance), 0) AS share"),
            expr("sum(share) FILTER (WHERE chance IS NULL) AS before"),
        )

    # Each step multiplies the error by at most `damping`, so the last step's delta bounds the remaining error.
    # Dropping the teleport state can amplify that error by a factor of six.
    error_factor = 6 * damping / (1 - damping)
    scores, error_bound = nodes.withColumn("share", lit(1 / node_count)), 2.0
    while error_bound >= tolerance:
        for _ in range(STEPS_PER_PASS):
            scores = propagate(scores)
        scores = materialize(scores)
        delta, total = scores.selectExpr(
            "sum(abs(share - before))", "sum(if(node IS NULL, 0, share))"
        ).first()
        error_bound = delta * error_factor
    return scores.dropna(subset="node").select(
        "node", (col("share") / total).alias("score")
    )


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, damping: float
) -> DataFrame:
    """Build the random walk's transition probabilities as `(source, target, chance)` rows.

    Teleportation goes through an extra state, the null node, so each step is a plain join and sum with no global
    total to collect. That state has a self-loop with probability 0.5 to prevent oscillation.
    Every state also has a self-loop with a null `chance`, which carries its previous score through a step.
    """
    teleport_node = lit(None).cast("bigint")
    null_prob = lit(None).cast("double")
    out_weights = materialize(
        edges.groupBy("source").agg(F.sum("weight").alias("out_weight"))
    )
    teleport_prob = when(col("out_weight").isNull(), 1.0).otherwise(1 - damping)
    one_row = nodes.sparkSession.range(1, numPartitions=1)
    transitions = [
        edges.join(out_weights, "source").select(
            "source", "target", expr("weight / out_weight") * damping
        ),
        nodes.toDF("source")
        .join(out_weights, "source", "left")
        .select("source", teleport_node, teleport_prob),
        nodes.select(teleport_node, "node", lit(0.5 / node_count)),
        one_row.select(teleport_node, teleport_node, lit(0.5)),
        nodes.select("node", "node", null_prob),
        one_row.select(teleport_node, teleport_node, null_prob),
    ]
    return union_all(df.toDF("source", "target", "chance") for df in transitions)
