"""Connected components of a graph given as an edge DataFrame.

Each task first joins its own share of the edges with union-find, which leaves
a spanning forest of at most one edge per node and task.  The forest is then
labelled in rounds: every node takes the lowest label among its neighbours,
passes it on to the node its old label names, and follows labels of labels.
Chains halve each round, so the rounds grow with the logarithm of a component's
diameter.

No node is ever a grouping key for all its neighbours: lowest labels are
aggregated before the shuffle, and joins read checkpointed tables, so Spark can
split a node with very many edges among tasks.  Checkpoints lie in the session's
checkpoint folder; a lost executor repeats one round at most.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.session import ensure_checkpoint_dir


def _forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link every node of a task's edges to the smallest node it reaches within the task."""
    parent: dict[int, int] = {}

    def root(node: int) -> int:
        while (up := parent.setdefault(node, node)) != node:
            parent[node] = parent[up]
            node = up
        return node

    for batch in batches:
        for a, b in zip(batch.column("src").to_pylist(), batch.column("dst").to_pylist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    for begin in range(0, len(nodes), 100_000):
        part = nodes[begin:begin + 100_000]
        yield pa.RecordBatch.from_arrays([pa.array(part, pa.int64()), pa.array([root(n) for n in part], pa.int64())],
                                         ["src", "dst"])


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node on an edge; component is the smallest node id.

    ``edges`` has long columns ``src`` and ``dst``; direction is ignored, edges
    without an end are dropped, and a node linked only to itself is not listed.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select("src", "dst").where("src != dst").mapInArrow(_forest, "src long, dst long")
    both = links.select("src", "dst").unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = both.checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("label")).select(
        "node", F.least("node", "label").alias("label")).checkpoint()
    total = None
    while True:
        # Labels only ever fall, so an unchanged sum means that none has changed.
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.select("node", F.col("label").alias("component"))
        total = now
        near = (both.join(labels.withColumnRenamed("node", "dst"), "dst")
                .groupBy(F.col("src").alias("node")).agg(F.min("label").alias("low")))
        lowered = near.join(labels, "node").select("node", "label", F.least("low", "label").alias("low"))
        hooked = (lowered.select("node", "low").unionByName(lowered.select(F.col("label").alias("node"), "low"))
                  .groupBy("node").agg(F.min("low").alias("label")).checkpoint())
        labels = (hooked.join(hooked.select(F.col("node").alias("label"), F.col("label").alias("next")), "label")
                  .select("node", F.col("next").alias("label")).checkpoint())
