"""Connected components of a graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least

from tapemill.operators.staging import materialize


def _relabel(labels: DataFrame, label_mapping: DataFrame) -> DataFrame:
    joined = labels.join(label_mapping.toDF("component", "target"), "component", "left")
    return joined.select("node", coalesce("target", "component").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the edge list (``node``, ``other``) with the smallest node ID in its ``component``.

    Each iteration merges every component into its lowest-labelled neighbour and then applies pointer jumping,
    so long chains converge in a logarithmic number of iterations. The edges are scanned once per iteration.
    """
    symmetric_edges = edges.select("node", "other").union(edges.select("other", "node"))
    labels = materialize(
        symmetric_edges.groupBy("node").agg(
            least("node", F.min("other")).alias("component")
        )
    )
    while True:
        labelled_edges = symmetric_edges.join(labels, "node").join(
            labels.toDF("other", "neighbour"), "other"
        )
        merge_candidates = labelled_edges.filter(col("neighbour") < col("component"))
        merges = materialize(
            merge_candidates.groupBy("component").agg(F.min("neighbour"))
        )
        if merges.isEmpty():
            return labels
        merged_labels = _relabel(labels, merges)
        labels = materialize(_relabel(merged_labels, merged_labels))
