"""Distributed connected components for graphs of any size."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, min_by

from reelwise.llm.kernels.graphs import first_connected
from reelwise.operators.relational import skew_aware_join
from reelwise.runtime import map_batches
from reelwise.scratch import RollingScratchTables, materialize

_CANDIDATE_SCHEMA = "node BIGINT, candidate BIGINT, turn BIGINT"


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a `component` label to every `node` in the edge list (`node`, `neighbour`).

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020). Each round labels every node with
    the first among itself and its neighbours in a new pseudo-random order, then drops the resulting
    self-loops. The graph shrinks by a constant fraction, so even a long chain needs only a
    logarithmic number of rounds. All nodes connected within one batch of edges are treated as
    neighbours, which saves most of those rounds. A component's label is the id of one of its nodes.
    """
    checkpoints = RollingScratchTables(keep=1)
    labels_by_round = []
    edges = checkpoints.save(edges.select("node", "neighbour"))
    while not labels_by_round or not edges.isEmpty():
        candidates = map_batches(
            edges, partial(first_connected, len(labels_by_round)), _CANDIDATE_SCHEMA
        )
        labels = materialize(
            candidates.groupBy("node").agg(min_by("candidate", "turn").alias("name"))
        )
        labels_by_round.append(labels)
        relabelled = _relabel_nodes(
            _relabel_nodes(edges, "node", labels, edges), "neighbour", labels, edges
        )
        edges = checkpoints.save(
            relabelled.filter("node != neighbour")
            .selectExpr(
                "least(node, neighbour) AS node",
                "greatest(node, neighbour) AS neighbour",
            )
            .distinct()
        )
    checkpoints.clear()

    # Compose the labels in reverse, so each join is no larger than the graph was in that round.
    final_labels = labels_by_round.pop()
    for labels in reversed(labels_by_round):
        final_labels = materialize(_relabel_nodes(labels, "name", final_labels, labels))
    return final_labels.withColumnRenamed("name", "component")


def _relabel_nodes(
    df: DataFrame, column: str, labels: DataFrame, skew_reference: DataFrame
) -> DataFrame:
    """Replace the node ids in `column` with their labels, leaving unlabelled nodes unchanged."""
    joined = skew_aware_join(
        df, labels.toDF(column, "_name"), column, "left", skew_reference
    )
    return joined.withColumn(column, coalesce("_name", column)).select(df.columns)
