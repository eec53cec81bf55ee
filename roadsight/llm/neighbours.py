"""Nearest vectors by inner product: inverted lists scanned a few dimensions at a time.

All vectors are put into lists by their nearest centroid, and a query reads the
lists nearest to it.  Within a list, vectors are compared with the query in
column blocks of a random rotation.  After a rotation the first columns are a
fair sample of all of them, so a partial distance tells how likely it is that
the full one can still be among the best; candidates that fail this test are
abandoned early.  To search by inner product, vectors get one more column that
brings them all to the same length, which makes the nearest also the one with
the largest product.

Equal vectors are searched once.  Lists and their queries are cut into blocks
of bounded size, so a dense region is shared among tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadsight.session import ensure_checkpoint_dir

#: Centroids and the number of lists to read are fitted on this many vectors at most.
FIT_ROWS = 20_000
MOST_LISTS = 1024
#: Vectors and queries that meet in one task at a time.
VECTOR_BLOCK, QUERY_BLOCK = 8192, 1024
COLUMNS = 16
#: How far beyond the best a partial distance must lie, in units of its spread, to be abandoned.
CONFIDENCE = 1.5


class Lists(NamedTuple):
    centroids: np.ndarray
    rotation: np.ndarray
    longest: float
    #: Number of lists that a query reads.
    probes: int

    def levelled(self, vectors: np.ndarray) -> np.ndarray:
        """Rotated vectors with the column that makes them equally long."""
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors.astype(np.float64) ** 2).sum(1), 0))
        return np.column_stack((vectors, rest)).astype(np.float32) @ self.rotation

    def by_distance(self, levelled: np.ndarray) -> np.ndarray:
        return 0.5 * (self.centroids**2).sum(1) - levelled @ self.centroids.T


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1)


def fit_lists(sample: np.ndarray, rows: int, longest: float, k: int, recall: float, seed: int = 7) -> Lists:
    """Centroids by k-means, and as many probes as reach the wanted recall on the sample."""
    pick = np.random.default_rng(seed)
    size = sample.shape[1] + 1
    rotation = np.linalg.qr(pick.standard_normal((size, size)))[0].astype(np.float32)
    # Every list that is read returns its best, so lists grow with the table as their number does.
    count = int(min(MOST_LISTS, max(1, rows**0.5 / 5), len(sample)))
    lists = Lists(np.zeros((1, size), np.float32), rotation, longest, 1)
    points = lists.levelled(sample)
    centroids = points[pick.choice(len(points), count, replace=False)].copy()
    for _ in range(10):
        own = lists._replace(centroids=centroids).by_distance(points).argmin(1)
        total = np.zeros_like(centroids)
        np.add.at(total, own, points)
        members = np.bincount(own, minlength=count)
        centroids[members > 0] = total[members > 0] / members[members > 0, None]
    lists = lists._replace(centroids=centroids)
    own = lists.by_distance(points).argmin(1)
    asked = pick.choice(len(points), min(500, len(points)), replace=False)
    near = np.argsort(-(sample[asked] @ sample.T), axis=1)[:, 1:k + 1]
    order = np.argsort(np.argsort(lists.by_distance(points[asked]), axis=1), axis=1)
    needed = np.sort(np.take_along_axis(order, own[near], axis=1).reshape(-1))
    probes = int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]) + 1 if len(needed) else count
    return lists._replace(probes=probes)


def _placed(lists: Lists, probes: int, sizes: np.ndarray | None = None, least: int = 0):
    """Add to every vector the ``probes`` lists nearest to it, and further ones until they hold ``least`` ids."""
    def task(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                distance = lists.by_distance(lists.levelled(_matrix(part.column("vector"))))
                near = np.argsort(distance, axis=1, kind="stable").astype(np.int32)
                taken = np.full(len(near), min(probes, near.shape[1]))
                if sizes is not None:
                    short = (np.cumsum(sizes[near], axis=1) < least).sum(axis=1) + 1
                    taken = np.minimum(np.maximum(taken, short), near.shape[1])
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(
                        pa.array(np.concatenate(([0], np.cumsum(taken))).astype(np.int32)),
                        pa.array(near[np.arange(near.shape[1]) < taken[:, None]]))],
                    [*part.schema.names, "lists"])
    return task


def scan(queries: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Mask of the vectors that may be among each query's ``k`` nearest; both sides rotated."""
    size = vectors.shape[1]
    partial = np.zeros((len(queries), len(vectors)), np.float32)
    alive = np.ones(partial.shape, bool)
    best = np.full(len(queries), np.inf, np.float32)
    likely = None
    for begin in range(0, size, COLUMNS):
        end = min(begin + COLUMNS, size)
        a, b = queries[:, begin:end], vectors[:, begin:end]
        if alive.mean() > 0.1:
            partial += (a**2).sum(1)[:, None] + (b**2).sum(1) - 2 * (a @ b.T)
        else:
            q, v = np.nonzero(alive)
            partial[q, v] += ((a[q] - b[v]) ** 2).sum(1)
        if begin == 0 and len(vectors) > k:
            likely = np.argpartition(partial, k - 1, axis=1)[:, :k]
            best = ((queries[:, None] - vectors[likely]) ** 2).sum(2).max(1) * 1.0001
        slack = (1 + CONFIDENCE / end**0.5) ** 2 if end < size else 1.0
        alive &= partial * (size / end) <= (best * slack)[:, None]
        if likely is not None:
            # The vectors that set the bound stay, so that at least k are left.
            np.put_along_axis(alive, likely, True, axis=1)
    if len(vectors) > k:
        partial[~alive] = np.inf
        alive &= partial <= np.partition(partial, k - 1, axis=1)[:, k - 1:k] + 1e-5
    return alive


def _compared(lists: Lists, k: int):
    def task(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        schema = pa.schema([("query", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        asked, stored = (_matrix(t.column("vector").combine_chunks()) for t in (queries, vectors))
        q, v = np.nonzero(scan(lists.levelled(asked), lists.levelled(stored), k))
        score = np.concatenate([np.einsum("ij,ij->i", asked[q[i:i + 65536]].astype(np.float64),
                                          stored[v[i:i + 65536]].astype(np.float64)) for i in range(0, len(q), 65536)])
        ids = vectors.column("ids").combine_chunks().take(pa.array(v))
        each = np.diff(ids.offsets.to_numpy())
        return pa.table([pa.array(np.repeat(queries.column("query").to_numpy()[q], each)), ids.flatten(),
                         pa.array(np.repeat(score, each))], schema=schema)
    return task


def nearest(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.96,
            key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of every query row among all other rows.

    ``is_query`` is an SQL condition on the key column.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``, the inner product of the original
    vectors in double precision; equal scores go to the smaller id.  Rows take no
    part if the key or vector is null, all components are zero, a component is
    null or not finite, or the length is not the commonest one.  ``recall`` is
    the share of true neighbours wanted from the lists that are read; every query
    has ``k`` rows if there are as many others.  Repeated rows are listed each.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    rows = vectors.where(F.expr(is_query).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.where(F.col("id").isNotNull() & F.forall(
        "vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0))
    usual = rows.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x)).alias("longest")
    ).orderBy(F.desc("n"), "size").first()
    if usual is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = rows.where(F.size("vector") == usual["size"])
    sample = rows.select("vector").orderBy(F.xxhash64("id")).limit(FIT_ROWS).toPandas()["vector"]
    lists = fit_lists(np.stack(sample).astype(np.float32), usual["n"], usual["longest"] ** 0.5, k, recall)

    # Of equal vectors only the smallest ids can be among the nearest: k, and one for the query itself.
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = (rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1)
                .groupBy("vector").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    stored = (distinct.mapInArrow(_placed(lists, 1), "vector array<double>, ids array<long>, lists array<int>")
              .select("vector", "ids", F.col("lists")[0].alias("list")).checkpoint())
    # One row for each list, of which there are MOST_LISTS at most.
    sizes = np.zeros(len(lists.centroids), np.int64)
    for place, count in stored.groupBy("list").agg(F.sum(F.size("ids"))).collect():
        sizes[place] = count
    asking = rows.where("asks")
    asked = (asking.groupBy("vector").agg(F.min("id").alias("query"))
             .mapInArrow(_placed(lists, lists.probes, sizes, k + 1), "vector array<double>, query long, lists array<int>")
             .select("vector", "query", F.explode("lists").alias("list")).checkpoint())
    parts = (stored.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / VECTOR_BLOCK).cast("int").alias("vector_blocks"))
             .join(asked.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / QUERY_BLOCK).cast("int").alias("query_blocks")), "list"))
    stored = (stored.join(parts, "list").withColumn("v", F.pmod(F.hash(F.col("ids")[0]), "vector_blocks"))
              .withColumn("q", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1))))
    asked = (asked.join(parts, "list").withColumn("q", F.pmod(F.hash("query"), "query_blocks"))
             .withColumn("v", F.explode(F.sequence(F.lit(0), F.col("vector_blocks") - 1))))
    found = (asked.select("list", "q", "v", "query", "vector").groupBy("list", "q", "v")
             .cogroup(stored.select("list", "q", "v", "ids", "vector").groupBy("list", "q", "v"))
             .applyInArrow(_compared(lists, k + 1), "query long, vec_id long, score double"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    found = found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).checkpoint()
    same = asking.join(asking.groupBy("vector").agg(F.min("id").alias("query")), "vector").select("query", F.col("id").alias("query_id"))
    ranked = Window.partitionBy("query_id").orderBy("place")
    return (same.join(found, "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), "vec_id % 20 = 0")
