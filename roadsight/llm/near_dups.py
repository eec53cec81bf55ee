"""Near-duplicate documents: SuperMinHash banding, exact verification, union-find grouping.

Texts with equal shingle sets are one node, so exact copies cost no comparisons.
Nodes that share a band of their signatures share a bucket.  Within the buckets,
the pairs that look most alike are confirmed on the full shingle sets and joined
into groups, and then all pairs between groups that may still be alike.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadsight.llm.alike import equal_sets, groups_of_rows, one_bucket_per_set, slot_bytes, with_places
from roadsight.llm.minhash import SHINGLE, bands, shingles, signatures
from roadsight.llm.text import mix, settled, slices


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and fingerprint of every shingle set, its signature and the keys of its bands."""
    for batch in slices(batches, "text"):
        owner, value = shingles(batch.column("text"))
        signature = signatures(owner, value, batch.num_rows)
        keys = bands(signature)
        content = np.zeros((2, batch.num_rows), np.uint64)
        np.add.at(content[0], owner, mix(value))
        np.add.at(content[1], owner, mix(value ^ np.uint64(SHINGLE)))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(np.bincount(owner, minlength=batch.num_rows)),
             pa.array(content[0].view(np.int64)), pa.array(content[1].view(np.int64)), batch.column("mark"), batch.column("place"),
             slot_bytes(signature), pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]),
                                                             pa.array(keys.reshape(-1).view(np.int64)))],
            ["id", "n", "a", "b", "mark", "place", "slots", "bands"])


def near_duplicate_groups(rows: DataFrame, key: str = "doc_id", text: str = "text", percent: int = 75) -> DataFrame:
    """The group of near-duplicates that each row belongs to.

    Two texts are linked if their sets of distinct 5-word shingles, A to Z in
    lower case, share at least ``percent`` percent of their union; groups are
    what links reach.  Returns one row per input row: ``id``, ``n_shingles``,
    ``component_id`` (smallest id of the group) and ``kept`` (whether the row
    has that id).  A text of one to four words is a single shingle.  Null and
    empty texts are linked with nothing.  Every row is judged by its own text, so
    rows that share a key may be in different groups; a row without a key has a null
    component and is kept.  Other columns of the input play no part.  Texts that are
    75 percent alike miss each other in all 32 bands about five times in a million.
    """
    texts = with_places(rows, key, text)
    sets = settled(texts.mapInArrow(
        _signed, "id long, n long, a long, b long, mark long, place long, slots binary, bands array<long>"))
    nodes = equal_sets(sets)
    banded = sets.select("place", "bands").join(nodes.select(F.col("node").alias("id"), "place"), "place")
    members = settled(one_bucket_per_set(banded.select("id", F.explode("bands").alias("bucket"), F.lit(1).alias("texts"))))
    found = groups_of_rows(texts, sets, nodes, members, SHINGLE, percent)
    return (found.withColumn("component_id", F.when(F.col("id").isNotNull(), F.col("component_id")))
            .withColumn("kept", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True))))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate group of every document, and the one document of each group to keep."""
    found = near_duplicate_groups(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id", "kept")
