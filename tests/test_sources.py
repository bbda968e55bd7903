"""Readers of landed files, the CSV writer and column helpers, on small files written here."""

from __future__ import annotations

import json
import random
from pathlib import Path

import pytest

from capledger.operators.columns import map_columns, rename_relocate, select_by_pattern, when_column_present
from capledger.operators.reshape import split_to_columns, unpivot_offsets
from capledger.sources import sinks

# Made-up texts that a table must carry unchanged.
TEXTS = [None, "", "NA", "null", " outer ", "a,b", 'say "hi"', "two\nlines", "cr\r\nlf", '"', ",", "\\", "\\N", "é 中", "\t", "#x", "NA "]


@pytest.fixture
def small_blocks(spark):
    """Files are split as if they were large."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


# Made-up layer: a feature with an id, one without, one with a text for an id; drifting property names.
FEATURES = [
    {"type": "Feature", "id": 7, "properties": {"CIPNo": "557-100", "OBJECTID": 3, "EditDate": 1700000000000, "empty": None},
     "geometry": {"type": "LineString", "coordinates": [[10.0, 45.0], [10.10, 1e-7]]}},
    {"type": "Feature", "properties": {"CIPno": "557-200", "note": "two\nlines, [x]"}, "geometry": None},
    {"type": "Feature", "id": "b-1", "properties": {}, "geometry": None, "edited_at": 1_600_000_000_000_001}]


def _by_lines(name: str, features: list) -> str:
    return f'{{\n"type": "FeatureCollection",\n"name": "{name}",\n"features": [\n' + ",\n".join(map(json.dumps, features)) + "\n]\n}\n"


def test_csv_tells_null_from_the_text_na(spark, scratch):
    df = spark.createDataFrame([(None, "NA", "", " x", ["a", None], 1)], "a string, b string, c string, d string, e array<string>, f int")
    sinks.write_csv(df, f"{scratch}/out")
    text = "".join(p.read_text() for p in Path(scratch, "out").glob("part-*"))
    assert text == 'a,b,c,d,e,f\nNA,"NA",""," x","[""a"",null]",1\n'


def test_column_helpers(spark):
    df = spark.createDataFrame([(1, "a", 2, "x")], "fiscal_year int, Title string, boe_amt int, bureau_min string")
    assert select_by_pattern(df, ends_with=["_amt"], any_of=["nope"]).columns == ["boe_amt"]
    assert select_by_pattern(df, contains=["MIN"], drop=True).columns == ["fiscal_year", "Title", "boe_amt"]
    with pytest.raises(ValueError):
        select_by_pattern(df, all_of=["nope"])
    moved = rename_relocate(df, renames={"title": "Title"}, move=["boe_amt"], before="fiscal_year")
    assert moved.columns == ["boe_amt", "fiscal_year", "title", "bureau_min"]
    doubled = map_columns(df, lambda c: c * 2, suffix="_amt")
    assert doubled.collect()[0].boe_amt == 4
    assert when_column_present(df, "missing", lambda d: d.limit(0)).count() == 1


def test_split_and_unpivot(spark):
    df = spark.createDataFrame([("1 2",), ("1 2 3 4",)], "t string")
    ok = split_to_columns(df.limit(1), "t", ["a", "b", "c"]).collect()[0]
    assert (ok.a, ok.b, ok.c) == ("1", "2", None)
    with pytest.raises(Exception):
        split_to_columns(df, "t", ["a", "b", "c"]).collect()
    assert split_to_columns(df, "t", ["a", "b", "c"], too_many="drop").count() == 2
    wide = spark.createDataFrame([("p", 1, None, 3)], "id string, fy1 int, fy2 int, fy3 int")
    long = unpivot_offsets(wide, ["id"], ["fy1", "fy2", "fy3"], "offset_fy", "amt")
    assert sorted(tuple(r) for r in long.collect()) == [("p", 0, 1), ("p", 1, None), ("p", 2, 3)]
    only0 = unpivot_offsets(wide, ["id"], ["fy1", "fy2", "fy3"], "offset_fy", "amt", offsets=[0])
    assert [tuple(r) for r in only0.collect()] == [("p", 0, 1)]
