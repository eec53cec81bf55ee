"""Divide rows into shards of bounded size by extendible hashing.

A shard is a bucket named by the first bits of its rows' hashes.  Only a bucket
that outgrows the limit is split, on one more bit, so shards differ in depth and
rows that arrive later split few of them.  The sizes of all buckets down to a
depth come from one grouped pass over hashes and sizes; the directory then names,
for every cell of that depth, the shortest prefix whose bucket fits.  Where cells
at that depth are still too large, their rows alone go through deeper bits.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadsight.session import ensure_checkpoint_dir

LIMIT_BYTES = 16 << 20
MOST_BITS = 60


def _value_bytes(value: Column, kind: T.DataType) -> Column:
    if isinstance(kind, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(value).cast("long"), F.lit(0))
    inside = F.lit(0).cast("long")
    if isinstance(kind, T.StructType):
        inside = sum((_value_bytes(value.getField(f.name), f.dataType) for f in kind.fields), inside)
    elif isinstance(kind, T.MapType):
        inside = (_value_bytes(F.map_keys(value), T.ArrayType(kind.keyType))
                  + _value_bytes(F.map_values(value), T.ArrayType(kind.valueType)))
    elif isinstance(kind, T.ArrayType):
        if isinstance(kind.elementType, (T.StringType, T.BinaryType, T.StructType, T.MapType, T.ArrayType)):
            inside = F.aggregate(value, inside, lambda total, item: total + _value_bytes(item, kind.elementType))
        else:
            inside = F.array_size(value).cast("long") * 8
    return F.coalesce(inside, F.lit(0)) + 8


def row_bytes(rows: DataFrame) -> Column:
    """Bytes of a row: the length of texts, 8 for any other value, and what arrays, maps and structs hold."""
    return sum((_value_bytes(F.col(f"`{f.name}`"), f.dataType) for f in rows.schema.fields), F.lit(0).cast("long"))


def _prefix(bits: Column | int) -> Column:
    """The first ``bits`` bits of the hash, as a number."""
    bits = F.lit(bits) if isinstance(bits, int) else bits
    return F.when(bits == 0, F.lit(0).cast("long")).otherwise(F.call_function("shiftrightunsigned", F.col("_hash"), 64 - bits))


def with_shards(rows: DataFrame, key: str, limit: int = LIMIT_BYTES) -> DataFrame:
    """All rows with ``shard``, the bits that name their shard, and ``shard_bytes``, the size of the row.

    No shard holds more than ``limit`` bytes, unless a single row does, which
    then has a shard of its own.  Rows are hashed by key and content.  Rows that
    are equal in every column have one hash; if they outgrow the limit together,
    they are dealt evenly to numbered parts of their shard (``0110-3``).  Columns
    of the input named like the two new ones are replaced.  An empty table has no
    shards; a null key hashes like any value.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    hashable = [f"`{f.name}`" for f in rows.schema.fields if isinstance(f.dataType, (T.AtomicType, T.ArrayType))]
    rows = rows.withColumns({"shard_bytes": row_bytes(rows), "_hash": F.xxhash64(f"`{key}`", *hashable)})
    total = rows.agg(F.sum("shard_bytes")).first()[0] or 0
    start, bits = 0, min(MOST_BITS, max(3, math.ceil(math.log2(max(1, total / limit))) + 3))
    shards = []
    while True:
        cells = (rows.groupBy(_prefix(bits).alias("_cell"))
                 .agg(F.sum("shard_bytes").alias("size"), F.min("_hash").alias("low"), F.max("_hash").alias("high"))
                 .checkpoint())
        buckets = cells.select("_cell", "size", F.explode(F.sequence(F.lit(start), F.lit(bits))).alias("depth")).withColumn(
            "bucket", F.call_function("shiftright", F.col("_cell"), bits - F.col("depth")))
        fitting = (buckets.groupBy("depth", "bucket").agg(F.sum("size").alias("whole")).where(F.col("whole") <= limit))
        shortest = (buckets.join(fitting, ["depth", "bucket"]).groupBy("_cell").agg(F.min("depth").alias("depth")))
        more = (F.col("size") > limit) & (F.col("low") != F.col("high")) & F.lit(bits < MOST_BITS)
        directory = cells.join(shortest, "_cell", "left").select(
            "_cell", more.alias("_more"), F.coalesce("depth", F.lit(bits)).alias("_depth"),
            F.when(F.col("size") > limit, F.ceil(2 * F.col("size") / limit)).otherwise(1).alias("_parts")).checkpoint()
        placed = rows.withColumn("_cell", _prefix(bits)).join(directory, "_cell")
        name = F.substring(F.lpad(F.bin("_cell"), bits, "0"), F.lit(1), F.col("_depth"))
        part = F.when(F.col("_parts") > 1, F.concat(F.lit("-"), F.pmod(F.monotonically_increasing_id(), "_parts").cast("string")))
        shards.append(placed.where("not _more").withColumn("shard", F.concat(name, F.coalesce(part, F.lit("")))))
        if directory.where("_more").isEmpty():
            break
        rows = placed.where("_more").drop("_cell", "_more", "_depth", "_parts")
        start, bits = bits + 1, min(MOST_BITS, bits + 8)
    out = shards[0]
    for further in shards[1:]:
        out = out.unionByName(further)
    return out.drop("_hash", "_cell", "_more", "_depth", "_parts")


def write_shards(rows: DataFrame, key: str, path: str, limit: int = LIMIT_BYTES) -> None:
    """Write every shard as one Parquet file in a folder of its own below ``path``, which must not exist."""
    with_shards(rows, key, limit).drop("shard_bytes").repartition("shard").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The shard of every document, none above 16 MB."""
    return with_shards(spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").select("doc_id", "shard", "shard_bytes")
