"""Decoding line geometry exported from a spatial database as hex extended WKB.

The header (byte order, type, SRID) is read with native string functions.
The coordinate arrays are unpacked by a vectorised pandas function that
reads each row's bytes with numpy, in Arrow batches; a row's work is a
handful of array views, so the Python step stays a small helper.
"""

from __future__ import annotations

import struct

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

WKB_LINESTRING = 2
WKB_MULTILINESTRING = 5
EWKB_Z = 0x80000000
EWKB_M = 0x40000000
EWKB_SRID = 0x20000000


class WKBError(ValueError):
    """The bytes are not a LineString or MultiLineString in (E)WKB."""


def _parse(data: bytes) -> tuple[int | None, list[list[float]]]:
    """(srid, parts as flat x, y lists) of one (Multi)LineString in (E)WKB."""
    pos = 0

    def header():
        nonlocal pos
        order = "<" if data[pos] == 1 else ">"
        (kind,) = struct.unpack_from(order + "I", data, pos + 1)
        pos += 5
        srid = None
        if kind & EWKB_SRID:
            (srid,) = struct.unpack_from(order + "I", data, pos)
            pos += 4
        dims = 2 + (1 if kind & EWKB_Z else 0) + (1 if kind & EWKB_M else 0)
        base = kind & 0x0FFFFFFF
        if base >= 1000:
            dims = 2 + (base // 1000 in (1, 2)) + 2 * (base // 1000 == 3)
            base %= 1000
        return order, base, srid, dims

    def line(order, dims):
        nonlocal pos
        (n,) = struct.unpack_from(order + "I", data, pos)
        pos += 4
        values = np.frombuffer(data, dtype=np.dtype(order + "f8"), count=n * dims, offset=pos)
        pos += 8 * n * dims
        return values.reshape(n, dims)[:, :2].ravel().tolist()

    order, base, srid, dims = header()
    if base == WKB_LINESTRING:
        return srid, [line(order, dims)]
    if base != WKB_MULTILINESTRING:
        raise WKBError(f"unsupported geometry type {base}")
    (count,) = struct.unpack_from(order + "I", data, pos)
    pos += 4
    parts = []
    for _ in range(count):
        p_order, p_base, _, p_dims = header()
        if p_base != WKB_LINESTRING:
            raise WKBError(f"unexpected part type {p_base}")
        parts.append(line(p_order, p_dims))
    return srid, parts


# A type object rather than a DDL string: workers unpickle this module
# without a session to parse DDL with.
_DECODED = T.StructType([T.StructField("srid", T.IntegerType()),
                         T.StructField("parts", T.ArrayType(T.ArrayType(T.DoubleType())))])


@F.pandas_udf(_DECODED)
def _decode(hexes: pd.Series) -> pd.DataFrame:
    srids, parts = [], []
    for h in hexes:
        if h is None:
            srids.append(None)
            parts.append(None)
            continue
        srid, p = _parse(bytes.fromhex(h))
        srids.append(srid)
        parts.append(p)
    return pd.DataFrame({"srid": pd.array(srids, dtype="Int32"), "parts": parts})


def lines_from_flat(parts: Column) -> Column:
    """Parts of flat [x0, y0, x1, y1, ...] lists as parts of ``struct<x, y>`` vertices."""
    def vertices(p):
        count = (F.size(p) / 2).cast("int")
        index = F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(index, lambda i: F.struct(F.get(p, i * 2).alias("x"), F.get(p, i * 2 + 1).alias("y")))
    return F.transform(parts, vertices)


def decode_lines(df: DataFrame, hex_col: str) -> DataFrame:
    """Add ``srid`` and ``geometry`` (parts of x, y vertices) decoded from a hex (E)WKB column."""
    decoded = df.withColumn("__wkb", _decode(F.col(hex_col)))
    return decoded.withColumn("srid", F.col("__wkb.srid")).withColumn(
        "geometry", F.when(F.col("__wkb.parts").isNotNull(), lines_from_flat(F.col("__wkb.parts")))).drop("__wkb")
