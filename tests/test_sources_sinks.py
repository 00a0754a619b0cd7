"""Real text folders, delimited round trips and line tables."""

import os
import tempfile

from pyspark.sql import functions as F

from feedloom import layout
from feedloom.sinks.delimited import write_delimited
from feedloom.sources.delimited import parse_delimited_lines, read_delimited, read_delimited_files


def test_delimited_round_trip_keeps_odd_values(spark):
    # made-up values with delimiters, quotes, outer spaces, empty strings and nulls
    rows = [
        ("a|b", ' "q" ', None, ""),
        ("  lead", "trail  ", "x,y", "\tTab"),
        (None, None, None, None),
    ]
    df = spark.createDataFrame(rows, "c1 string, c2 string, c3 string, c4 string")
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")
    write_delimited(df.repartition(2), folder)
    write_delimited(df, folder)
    back = read_delimited_files(spark, folder)
    assert back.columns == df.columns
    # '' is written as "" but, like null, reads back as null under an empty null marker.
    expected = [tuple(None if v == "" else v for v in r) for r in rows]
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(expected, key=repr)
    parts = [p for p in os.listdir(folder) if p.startswith("part-") and os.path.getsize(os.path.join(folder, p))]
    for p in parts:
        with open(os.path.join(folder, p)) as fh:
            assert fh.readline().rstrip("\n") == "c1|c2|c3|c4"


def test_export_lines_follow_file_reader_rules(spark):
    header = "|".join(layout.PUBLISHED_COLUMNS)
    # made-up export lines: padded values, a quoted pipe, a short line and a long line
    lines = [
        ("/x/part-0.csv", 1, header),
        ("/x/part-0.csv", 2, " 39 |" + "|".join(["v"] * 23)),
        ("/x/part-0.csv", 3, '"a|b"|' + "|".join([""] * 22)),
        ("/x/part-1.csv", 1, header),
        ("/x/part-1.csv", 2, "|".join(["w"] * 22)),
        ("/x/part-1.csv", 3, "|".join(["z"] * 26)),
    ]
    df = spark.createDataFrame(lines, "export_path string, line_no bigint, line string")
    got = read_delimited(df).collect()
    assert len(got) == 4
    by_first = {r[0]: r for r in got}
    assert by_first[" 39 "][1] == "v"
    assert by_first["a|b"][1] is None
    assert by_first["w"]["fecha_carga"] is None and by_first["w"]["MES_CORTE"] == "w"
    assert by_first["z"]["fecha_proceso"] == "z"
    assert parse_delimited_lines(df, ["a", "b"]).where(F.col("a") == "a|b").count() == 1


def test_typed_frame_from_type_dictionary(spark):
    import pytest

    from feedloom.sources.typed import typed_frame

    empty = typed_frame(spark, {"CVE": "varchar", "N": "INT", "X": "dob", "OK": "bool"})
    assert empty.count() == 0
    assert [f.dataType.simpleString() for f in empty.schema.fields] == ["string", "int", "double", "boolean"]
    assert all(f.nullable for f in empty.schema.fields)
    full = typed_frame(spark, {"CVE": "varchar2", "N": "int"}, [("01", 1), (None, None)])
    assert full.count() == 2
    with pytest.raises(ValueError):
        typed_frame(spark, {"D": "date"})
