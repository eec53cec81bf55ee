"""Features read in byte ranges, and accident files loaded into a stored table."""

from __future__ import annotations

import json
import uuid
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from roadsight.sources.geojson import feature_texts, features_in_range

# Features made up for the test: braces and quotes in text, any order of keys, nested objects, no geometry.
FEATURES = [
    {"type": "Feature", "properties": {"n": 0, "text": 'a {"type":"Feature"} \\" ,{ é'}, "geometry": {"type": "Point", "coordinates": [8.5, 47.25]}},
    {"id": "1", "properties": {"n": 1, "text": None}, "geometry": None, "type": "Feature"},
    {"type": "Feature", "properties": {"n": 2, "text": "x" * 300 + "{"}, "geometry": {"type": "Point", "coordinates": [8, 47, 400.5]}},
    {"type": "Feature", "geometry": {"coordinates": [1e-7, 2], "type": "Point"}, "properties": {"n": 3, "text": "日本 ]}"}}]


@pytest.fixture
def folder(scratch_dir):
    path = Path(scratch_dir, uuid.uuid4().hex)
    path.mkdir()
    return path


@pytest.mark.parametrize("style", [{"separators": (",", ":")}, {"indent": 2}, {"ensure_ascii": False}])
def test_every_feature_once_whatever_the_ranges(folder, style):
    head = {"type": "FeatureCollection", "crs": {"type": "name", "properties": {"name": "x"}}, "features": FEATURES}
    path = folder / "made_up.json"
    path.write_text(json.dumps(head, **style))
    size = path.stat().st_size
    for step in (1, 7, 64, 333, size):
        found = [json.loads(f.text) for at in range(0, size, step) for f in features_in_range(f"file:{path}", at, min(at + step, size))]
        assert found == FEATURES


def test_spark_reads_one_file_in_several_tasks(spark, folder):
    (folder / "a.json").write_text(json.dumps({"type": "FeatureCollection", "features": FEATURES * 50}))
    (folder / "b.json").write_text('{"type":"FeatureCollection","features":[]}')
    rows = feature_texts(spark, [f"file:{folder}/a.json", f"file:{folder}/b.json"], range_bytes=4000)
    assert rows.count() == 200 and rows.select(F.spark_partition_id()).distinct().count() > 3


def test_unfinished_file_fails(folder):
    (folder / "cut.json").write_text(json.dumps({"type": "FeatureCollection", "features": FEATURES})[:-60])
    with pytest.raises(ValueError, match="does not end"):
        list(features_in_range(f"file:{folder}/cut.json", 0, 10**6))


def accidents(path, *uids, flag="yes"):
    # Accidents made up for the test.
    path.write_text(json.dumps({"type": "FeatureCollection", "features": [
        {"type": "Feature", "geometry": {"type": "Point", "coordinates": [8.5, 47.3]}, "properties": {
            "accident_uid": uid, "accident_year": "2020", "accident_month": "1", "accident_hour": "07",
            "accident_location_chlv95_e": "2683000.9", "accident_location_chlv95_n": "1247000", "accident_involving_pedestrian": flag,
            "accident_involving_bicycle": "No", "accident_involving_motorcycle": "0"}} for uid in uids]}))
