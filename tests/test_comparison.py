"""Corrections and export differences on made-up rows."""

import datetime as dt

from feedloom import layout
from feedloom.operators.comparison import export_differences, movement_corrections

FOLDER = layout.LANDING_FOLDER


def _line(patron, user, time="10.00.00"):
    """A made-up detail record."""
    return f"{patron:8}10202301000000001" + "2023-01-05" + "01" + "2023-01-06" + "3911" + "3911" + f"{user:8}{time:8}"


def test_corrections_follow_a_key_through_files_and_blocks(spark):
    names = ["EACEMEX_b.txt", "EACEMEX_a.txt"]  # b was delivered first
    files = spark.createDataFrame(
        [(n, FOLDER + n, FOLDER, dt.datetime(2023, 1, i + 1), 100) for i, n in enumerate(names)],
        "file_name string, file_path string, folder string, modified_at timestamp, size_bytes long",
    )
    lines = [
        (names[0], 1, _line("A", "ana")), (names[0], 2, _line("B", "ana")), (names[0], 3, _line(" A", "ana")),
        (names[0], 5, _line("A", "", "11.00.00")), (names[0], 6, "  "), (names[1], 1, _line("A", "")),
        (names[1], 2, _line("B", "ana")), (names[1], 9, _line("A", "eva")), (names[1], 10, _line("a", "eva")),
    ]
    lines = spark.createDataFrame([(FOLDER + n, i, x) for n, i, x in lines], "file_path string, line_no long, line string")
    want = [
        (names[1], 1, "A", 2, ["HORA_CAPTURA"], None, "11.00.00", None, "10.00.00"),
        (names[1], 9, "A", 3, ["USUARIO"], None, "10.00.00", "eva", "10.00.00"),
        (names[0], 5, "A", 1, ["USUARIO", "HORA_CAPTURA"], "ana", "10.00.00", None, "11.00.00"),
    ]
    for block in (1, 4, 1000):
        rows = movement_corrections(files, lines, block_lines=block).drop(*layout.KEY_FIELDS[1:])
        assert sorted(map(tuple, rows.collect()), key=lambda r: r[:2]) == want


def test_export_differences_by_folder_and_key(spark):
    columns, keys = ["K", "V", "W"], ["K"]
    staged = [
        ("/x/", "same", "1", ""), ("/x/", "same", "1", None), ("/x/", "edited", "1", "a"), ("/x/", "lost", "1", "a"),
        ("/x/", "twice", "1", "a"), ("/x/", "swapped", "1", "a"), ("/x/", "swapped", "2", "b"), ("/z/", None, "1", "a"),
    ]
    exported = {
        "/x/p1": ["K|V|W", "same|1|", "edited|1|A", "twice|1|a", "twice|1|a", "swapped|1|b"],
        "/x/p2": ["K|V|W", "same|1|", "swapped|2|a"],
        "/y/p1": ["K|V|W", "new|1|a"],
    }
    lines = [(path, i + 1, line) for path, part in exported.items() for i, line in enumerate(part)]
    got = export_differences(
        spark.createDataFrame(lines, "export_path string, line_no long, line string"),
        spark.createDataFrame(staged, "export_folder string, K string, V string, W string"), columns, keys,
    )
    assert {r[:2]: tuple(r[2:]) for r in map(tuple, got.collect())} == {
        ("/x/", "edited"): (1, 1, ["W"]),
        ("/x/", "lost"): (1, 0, columns),
        ("/x/", "twice"): (0, 1, columns),
        ("/x/", "swapped"): (2, 2, []),
        ("/y/", "new"): (0, 1, columns),
        ("/z/", None): (1, 0, columns),
    }
