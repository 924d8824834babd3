"""Graph algorithms implemented as iterative joins and aggregations.

Intermediate results are checkpointed to the shared scratch directory, so query plans stay short
and a lost executor costs at most one pass. A node's neighbours are never collected in one task.
"""

from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playstrata.operators.joins import lookup
from playstrata.operators.rows import union_by_name
from playstrata.session import create_isolated_session, parallelism
from playstrata.sources.scratch import (
    materialize,
    materialize_steps,
    materialize_with_aggregate,
)

_CHECKPOINT_INTERVAL = 8

# Below this many edges, task startup overhead exceeds the processing time.
_MIN_EDGES_PER_TASK = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` connected to another by ``(a, b)`` edges with its ``component``.

    A component is identified by its minimum node. Alternates the large-star and small-star
    operations of Kiveris et al. (2014) until every component is a star centred on that node. The
    number of iterations is logarithmic, even for a long chain.
    """
    star_edges = materialize(
        edges.filter(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct()
    )
    changed = True
    while changed:
        star_edges, changed = materialize_with_aggregate(
            _small_star(_large_star(star_edges)), F.bool_or("moved")
        )
    node = F.explode(F.array("high", "low")).alias("node")
    return star_edges.select(node, F.col("low").alias("component")).distinct()


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 0.001,
    edges_per_slice: int = 1_000_000,
) -> DataFrame:
    """Add a PageRank ``rank`` to each distinct ``node``, given ``(source, target, weight)`` edges.

    Teleportation is uniform, including from dangling nodes. Dangling nodes therefore scale all
    ranks by the same factor, so the iteration ignores them and normalises once at the end. Score
    deltas shrink by ``damping`` per iteration; iteration stops when the sum of all remaining
    deltas is below ``tolerance``, relative to each rank.
    """
    if not 0 < damping < 1 or tolerance <= 0:
        raise ValueError(
            "damping must lie strictly between 0 and 1, and tolerance above 0"
        )
    spark = nodes.sparkSession
    indexed_nodes = materialize(_index_nodes(nodes, edges, edges_per_slice))
    transitions, (edge_count, max_slices) = materialize_with_aggregate(
        _build_transition_edges(indexed_nodes, edges),
        F.struct(F.count("*"), F.max("slices")),
    )
    # Without high-degree nodes, each iteration's scores are already partitioned for the next join.
    join_keys = ["source", "slice"] if (max_slices or 1) > 1 else ["source"]
    # Iterations are identical and balanced, so adaptive replanning would only add latency.
    num_partitions = min(parallelism(spark), edge_count // _MIN_EDGES_PER_TASK + 1)
    session_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(num_partitions),
    }
    reader = create_isolated_session(spark, session_conf).read.schema(
        transitions.schema
    )
    transitions = reader.parquet(*map(unquote, transitions.inputFiles()))
    ranks = materialize_steps(
        spark,
        lambda: _iterate_until_converged(transitions, join_keys, damping, tolerance),
    )
    return indexed_nodes.join(ranks, "id").select(*nodes.columns, "rank")


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its minimum neighbour."""
    return lookup(edges, _min_neighbours(edges, "low"), "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = F.col("low") != F.col("least")
    return (
        lookup(edges, _min_neighbours(edges, "high"), "high")
        .groupBy(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | is_rewired).alias("moved"))
    )


def _index_nodes(nodes: DataFrame, edges: DataFrame, edges_per_slice: int) -> DataFrame:
    """Add each node's numeric ``id``, ``total`` outgoing weight and number of edge ``slices``."""
    outgoing_stats = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("total"),
        F.ceil(F.count("*") / edges_per_slice).alias("slices"),
    )
    nodes_with_stats = nodes.join(outgoing_stats, "node", "left").fillna({"slices": 1})
    return nodes_with_stats.withColumn("id", F.monotonically_increasing_id())


def _build_transition_edges(indexed_nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return edges with their transition probability (``share``), plus null-share self-loops.

    The edges of a high-degree node are salted into slices. Each edge carries its own ``slice`` and
    its target's number of ``slices``. Every node gets a self-loop, which keeps nodes without
    incoming edges in each iteration.
    """
    normalised_edges = lookup(
        edges.withColumnRenamed("source", "node"), indexed_nodes, "node"
    ).select(
        F.col("id").alias("source"),
        F.pmod(F.xxhash64("target"), F.col("slices")).alias("slice"),
        F.col("target").alias("node"),
        (F.col("weight") / F.col("total")).alias("share"),
    )
    targets = indexed_nodes.select("node", F.col("id").alias("target"), "slices")
    self_loops = targets.withColumns({"source": F.col("target"), "slice": F.lit(0)})
    return union_by_name([lookup(normalised_edges, targets, "node"), self_loops]).drop(
        "node"
    )


def _iterate_until_converged(
    transitions: DataFrame, join_keys: list[str], damping: float, tolerance: float
) -> DataFrame:
    scores = transitions.filter(F.col("share").isNull()).select(
        F.col("target").alias("id"), "slices", F.lit(1 / (1 - damping)).alias("score")
    )
    convergence_stats = F.struct(
        F.max(F.abs(F.col("score") / F.col("before") - 1)), F.sum("score")
    )
    transitions = transitions.repartition(*join_keys).persist()
    update_scores = _make_rank_step(transitions, join_keys, damping)
    try:
        while True:
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = update_scores(scores)
            scores, (max_delta, total_score) = materialize_with_aggregate(
                scores, convergence_stats
            )
            if (max_delta or 0) * damping / (1 - damping) <= tolerance / 2:
                return scores.select(
                    "id", (F.col("score") / F.lit(total_score or 1.0)).alias("rank")
                )
    finally:
        transitions.unpersist()


def _make_rank_step(
    transitions: DataFrame, join_keys: list[str], damping: float
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that applies one PageRank iteration to the scores."""
    all_slices = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("slices") - 1))
    message_cols = [
        F.col("id").alias("source"),
        all_slices.alias("slice"),
        F.col("score"),
    ]
    target_id = F.col("target").alias("id")
    incoming_score = F.coalesce(F.sum(F.col("share") * F.col("score")), F.lit(0))
    agg_exprs = [
        F.max("slices").alias("slices"),
        (1 + damping * incoming_score).alias("score"),
        F.max(F.when(F.col("share").isNull(), F.col("score"))).alias("before"),
    ]

    def update_scores(scores: DataFrame) -> DataFrame:
        messages = transitions.join(
            scores.select(message_cols).hint("shuffle_hash"), join_keys
        )
        return messages.groupBy(target_id).agg(*agg_exprs)

    return update_scores
