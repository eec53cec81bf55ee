"""Words of many texts at once, as numpy arrays over Arrow buffers.

The operators of this package read whole texts inside Arrow tasks.  Looping
over words in Python would dominate their cost, so a slice of texts is split,
hashed and compared as flat arrays.  A word is a run of bytes other than space
and the control characters 9 to 13; null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadsight.session import ensure_checkpoint_dir

#: Texts are handled in slices of about this many bytes, so that the arrays
#: derived from them stay small; one longer text makes a slice of its own.
SLICE_BYTES = 2 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LETTER = np.arange(256) >= 128
_LETTER[65:91] = _LETTER[97:123] = True
_TERM = _LETTER.copy()
_TERM[48:58] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a slice: text ``d`` owns the words ``first[d]`` to ``first[d + 1]``.

    ``data`` holds every word followed by one space; word ``w`` is
    ``data[start[w]:end[w]]``.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def text_of(self) -> np.ndarray:
        """Number of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column, end to end, and where each text begins."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return whole[at[0]:at[-1]], at - at[0]


def slices(batches: Iterable[pa.RecordBatch], column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``size`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        _, at = utf8(batch.column(column))
        begin = 0
        while begin < batch.num_rows:
            end = max(begin + 1, int(np.searchsorted(at, at[begin] + size, "right")) - 1)
            yield batch.slice(begin, end - begin)
            begin = end


def split_words(column: pa.Array, lower: bool = False, letters: bool = False, terms: bool = False) -> Words:
    """Split every text of a column into words.

    ``lower`` lower-cases A to Z; ``letters`` also ends words at digits, ASCII
    punctuation and control characters; ``terms`` does the same but keeps digits.
    """
    data, at = utf8(column)
    if lower:
        data = _LOWER[data]
    solid = _LETTER[data] if letters else _TERM[data] if terms else ~_SPACE[data]
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    edge = at[:-1][at[:-1] < len(data)]
    begins[edge] = solid[edge]
    before = np.concatenate(([0], np.cumsum(begins)))
    inside = data[solid]
    word = before[1:][solid] - 1
    out = np.full(len(inside) + int(before[-1]), 32, np.uint8)
    out[np.arange(len(inside)) + word] = inside
    length = np.bincount(word, minlength=int(before[-1])).astype(np.int64)
    end = np.cumsum(length + 1) - 1
    return Words(out, end - length, end, before[at])


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(count: int) -> np.ndarray:
    out = np.full(max(count, 1), _BASE)
    out[0] = 1
    return np.multiply.accumulate(out)


def _terms(words: Words) -> np.ndarray:
    """What each byte adds to the hash of its word."""
    length = words.end - words.start + 1
    place = np.arange(len(words.data)) - np.repeat(words.start, length)
    return (words.data.astype(np.uint64) + np.uint64(1)) * _powers(int(length.max()))[place]


def word_hashes(words: Words) -> np.ndarray:
    """A 64-bit hash of every word."""
    return mix(np.add.reduceat(_terms(words), words.start)) if len(words.start) else np.zeros(0, np.uint64)


def prefix_hashes(words: Words, lengths: range) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first bytes of words, for each length a word has: number of the word and hash."""
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(_terms(words))))
    size = words.end - words.start
    long = [np.flatnonzero(size >= length) for length in lengths]
    return np.concatenate(long), mix(np.concatenate(
        [sums[words.start[at] + length] - sums[words.start[at]] for at, length in zip(long, lengths)]))


def gram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of every run of ``size`` neighbours, by doubling the length of hashed runs."""
    if len(hashes) < size:
        return np.zeros(0, np.uint64)
    total, done, block, length = None, 0, hashes, 1
    power = _BASE
    scale = np.uint64(1)
    with np.errstate(over="ignore"):
        while size:
            if size & 1:
                if total is None:
                    total = block
                else:
                    keep = min(len(total), len(block) - done)
                    total = total[:keep] + scale * block[done:done + keep]
                done += length
                scale = scale * power
            size >>= 1
            if size:
                block = block[:-length] + power * block[length:]
                length, power = length * 2, power * power
    return mix(total)


def settled(table: DataFrame) -> DataFrame:
    """Write a table once in the session's checkpoint folder and read it back.

    This cuts lineage as a checkpoint does; beyond that Spark knows the size of the
    table, and so joins small ones without shuffling the other side.
    """
    path = f"{ensure_checkpoint_dir(table.sparkSession)}/settled-{uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def whole_groups(batches: Iterable[pa.RecordBatch], column: str) -> Iterator[pa.RecordBatch]:
    """Cut sorted batches anew, so that neighbours that agree in a long ``column`` stay in one batch."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(column).to_numpy()
        other = np.flatnonzero(keys != keys[-1])
        begin = int(other[-1]) + 1 if len(other) else 0
        if held and (begin or held[0].column(column)[0].as_py() != keys[0]):
            yield joined([*held, batch.slice(0, begin)])
            held = []
        elif begin:
            yield batch.slice(0, begin)
        held.append(batch.slice(begin))
    if held:
        yield joined(held)


def joined(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    """One batch with the rows of several."""
    return pa.Table.from_batches(batches).combine_chunks().to_batches()[0]


def row_key(key: str, text: str) -> list[Column]:
    """Columns that tell rows apart by key and text, null keys included.

    Rows that agree in both are copies, and any result of one holds for the other.
    """
    return [F.coalesce(F.col(key), F.xxhash64(text)).alias("_key"), F.hash(text).alias("_check")]


def keyed(rows: DataFrame, key: str, text: str) -> DataFrame:
    """The key and text of every row under fixed names, apart from all other columns."""
    return rows.select(F.col(key).cast("long").alias("id"), F.col(text).cast("string").alias("text")).select(
        "id", "text", *row_key("id", "text"))
