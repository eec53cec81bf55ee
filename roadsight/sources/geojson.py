"""A data source that reads the features of GeoJSON FeatureCollections in byte ranges.

A FeatureCollection is one JSON document, often on a single line, so Spark's own
JSON reader gives a whole file to one task.  This source cuts files into ranges.
A feature belongs to the range that holds its first byte; the task of that range
reads on until the feature ends, so a feature at a border appears exactly once.

A task that starts inside a document tries each opening brace in turn: only
where an object begins outside of text does a valid object follow, and the first
one of type Feature is where the task starts.  From there on the elements of
the array follow one another.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

#: Bytes of a file that one task starts features in, and bytes read at a time.
RANGE_BYTES = 32 << 20
READ_BYTES = 1 << 20

_TOKEN = re.compile(rb'"(?:[^"\\]|\\.)*+"|[{}"]', re.DOTALL)
_DECODER = json.JSONDecoder()


class FileRange(InputPartition):
    """Features of ``path`` whose first byte lies in ``begin`` to ``end``."""

    def __init__(self, path: str, begin: int, end: int):
        super().__init__((path, begin, end))
        self.path, self.begin, self.end = path, begin, end


class Feature(NamedTuple):
    at: int
    text: str


def _opened(path: str) -> tuple[fs.FileSystem, str]:
    """File system and path for the URIs that Spark lists, which may have one slash after ``file:``."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


class _Window:
    """The part of a file from a moving place on, read as far as it is needed."""

    def __init__(self, file: pa.NativeFile, at: int):
        self.file, self.at, self.data, self.size = file, at, b"", file.size()

    def more(self) -> bool:
        """Read on; false at the end of the file.  What is held doubles, so long features stay cheap."""
        begin = self.at + len(self.data)
        if begin >= self.size:
            return False
        self.data += self.file.read_at(min(max(READ_BYTES, len(self.data)), self.size - begin), begin)
        return True

    def skip(self, count: int) -> None:
        self.data, self.at = self.data[count:], self.at + count

    def next_byte(self) -> bytes:
        """The next byte that is no white space, which becomes the first one held; empty at the end."""
        while True:
            self.skip(len(self.data) - len(self.data.lstrip()))
            if self.data or not self.more():
                return self.data[:1]


def _object_length(window: _Window) -> int:
    """Length of the object that the window begins with."""
    depth, place = 0, 0
    while True:
        for token in _TOKEN.finditer(window.data, place):
            if token[0] == b'"':
                # Text that is not complete yet.
                place = token.start()
                break
            place = token.end()
            depth += (token[0] == b"{") - (token[0] == b"}")
            if not depth:
                return place
        if not window.more():
            raise ValueError(f"a feature that begins at byte {window.at} does not end")


def _to_first_feature(window: _Window, end: int) -> bool:
    """Move the window to the first feature that begins before ``end``."""
    if not window.at and window.next_byte() == b"{":
        window.skip(1)
    while window.at < end:
        brace = window.data.find(b"{")
        if brace < 0:
            window.skip(len(window.data))
            if not window.more():
                return False
            continue
        window.skip(brace)
        while window.at < end:
            try:
                found, _ = _DECODER.raw_decode(window.data.decode("latin-1"))
            except json.JSONDecodeError as error:
                cut = error.pos >= len(window.data) - 8 or error.msg.startswith("Unterminated string")
                if cut and window.more():
                    continue
                found = {}
            if found.get("type") == "Feature":
                return True
            window.skip(1)
            break
    return False


def features_in_range(path: str, begin: int, end: int) -> Iterator[Feature]:
    """Features whose first byte lies in the range, with their place in the file."""
    system, name = _opened(path)
    with system.open_input_file(name) as file:
        window = _Window(file, begin)
        found = _to_first_feature(window, end)
        while found and window.at < end:
            length = _object_length(window)
            yield Feature(window.at, window.data[:length].decode("utf-8"))
            window.skip(length)
            found = window.next_byte() == b","
            if found:
                window.skip(1)
                found = window.next_byte() == b"{"


class FeatureReader(DataSourceReader):
    def __init__(self, options: dict[str, str]):
        self.paths = json.loads(options["paths"])
        self.range_bytes = int(options.get("rangebytes", options.get("rangeBytes", RANGE_BYTES)))

    def partitions(self) -> Sequence[InputPartition]:
        ranges = []
        for path in self.paths:
            system, name = _opened(path)
            size = system.get_file_info(name).size
            ranges += [FileRange(path, at, min(at + self.range_bytes, size)) for at in range(0, size, self.range_bytes)]
        return ranges

    def read(self, partition: FileRange) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for feature in features_in_range(partition.path, partition.begin, partition.end):
            held.append((partition.path, *feature))
            size += len(feature.text)
            if size > READ_BYTES:
                yield self._batch(held)
                held, size = [], 0
        if held:
            yield self._batch(held)

    @staticmethod
    def _batch(rows: list[tuple[str, int, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["path", "at", "feature"])


class FeatureSource(DataSource):
    """``geojson_features``: path, first byte and JSON text of every feature of the files in option ``paths``."""

    @classmethod
    def name(cls) -> str:
        return "geojson_features"

    def schema(self) -> str:
        return "path string, at bigint, feature string"

    def reader(self, schema: StructType) -> FeatureReader:
        return FeatureReader(dict(self.options))


def feature_texts(spark: SparkSession, paths: Sequence[str], range_bytes: int = RANGE_BYTES) -> DataFrame:
    """One row for each feature of the files: ``path``, ``at`` and ``feature``, its JSON text."""
    spark.dataSource.register(FeatureSource)
    return (spark.read.format("geojson_features").option("paths", json.dumps(list(paths)))
            .option("rangeBytes", str(range_bytes)).load())
