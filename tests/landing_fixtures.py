"""Small landing areas built inside tests; every value is made up for the tests."""

from __future__ import annotations

import datetime as dt

FOLDER = "/data/landing/movtos/"

# A made-up detail file: line 4 is empty, line 9 starts with two spaces, line 10 stops at 51.
GOLDEN_DETAIL = [
    "A0000001102023040000000012023-05-02012023-05-0339110709USER1   08:00:00",
    "A0000002102023040000000022023-05-02012023-05-0339560709USER2   08:05:00",
    "A0000001102023040000000012023-05-02012023-05-0339114058USER3   07:00:00",
    "",
    "A0000003102023040000000032023-05-02012023-05-0340580709USER4   09:10:00",
    "A0000004102023040000000042023-05-02012023-05-0340110709USER5   09:20:00",
    "A0000005102023040000000052023-05-02012023-05-0339010709USER6   09:30:00",
    "B6      102023040000000062023-05-02012023-05-0315010709USER7   09:40:00",
    "  B6    102023040000000062023-05-02012023-05-0315010709USER8   09:50:00",
    "A0000007102023040000000072023-05-02012023-05-034006",
]

# A made-up control file whose fourth line declares 9 records.
GOLDEN_CONTROL = [
    "CONTROL REPORT",
    "",
    "REG. READ          :        9",
    "REG. ESC EN ARCH   :        9",
]

FILES_SCHEMA = "file_path string, file_name string, folder string, size_bytes bigint, modified_at timestamp_ntz"
LINES_SCHEMA = "file_path string, line_no bigint, line string"


def landing(spark, contents: dict[str, list[str]], folder: str = FOLDER, start=dt.datetime(2023, 5, 24, 8)):
    """Landing tables for files named in ``contents`` (name -> lines), all in ``folder``."""
    files, lines = [], []
    for i, (name, text) in enumerate(contents.items()):
        path = folder + name
        size = sum(len(t.encode()) + 1 for t in text)
        files.append((path, name, folder, size, start + dt.timedelta(minutes=i)))
        lines += [(path, n, t) for n, t in enumerate(text, start=1)]
    return spark.createDataFrame(files, FILES_SCHEMA), spark.createDataFrame(lines, LINES_SCHEMA)
