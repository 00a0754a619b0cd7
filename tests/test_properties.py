"""Laws of the record operators: idempotence, partitioning invariance, brute-force equality."""

import collections
import random

from pyspark.sql import functions as F

from feedloom import layout
from feedloom.operators import numbering, records
from feedloom.sources.landing import read_lines
from landing_fixtures import landing


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _skewed_detail(seed=7, n=3000):
    """Made-up detail lines; one employer holds a third of them, on few keys."""
    rng = random.Random(seed)
    lines = []
    for i in range(n):
        hot = i % 3 == 0
        employer = "Y6031157" if hot else f"E{rng.randrange(500):07d}"
        credit = f"{rng.randrange(3 if hot else 1000):09d}"
        pad = rng.choice(["", "  "]) if not hot else ""
        body = f"{employer}10202304{credit}2023-05-0201 2023-05-033911"[:51]
        tail = f"07{rng.randrange(10):02d}U{i:07d}08:00:00"
        line = (pad + body)[:51] + tail
        if rng.random() < 0.02:
            line = line[:40]
        if rng.random() < 0.02:
            line = "   "
        lines.append(line)
    return lines


def _brute_keep_last(lines):
    last = {}
    for no, line in enumerate(lines, start=1):
        if line.strip(" ") == "":
            continue
        last[line[:51]] = (no, line)
    return sorted(no for no, _ in last.values())


def test_keep_last_equals_brute_force_under_a_hot_key(spark):
    text = _skewed_detail()
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": text})
    kept = records.keep_last(records.parse_fixed_width(read_lines(files, lines)))
    assert sorted(r["line_no"] for r in kept.collect()) == _brute_keep_last(text)


def test_keep_last_is_idempotent_and_partition_free(spark):
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": _skewed_detail(1), "EACEMEX_20230524_2.txt": _skewed_detail(2)})
    parsed = records.parse_fixed_width(read_lines(files, lines))
    once = records.keep_last(parsed)
    assert _rows(records.keep_last(once)) == _rows(once)
    assert _rows(records.keep_last(parsed.repartition(13))) == _rows(once)
    assert _rows(records.keep_last(parsed.coalesce(1))) == _rows(once)


def test_group_max_with_join_back_equals_keep_last(spark):
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": _skewed_detail(3), "EACEMEX_20230524_2.txt": _skewed_detail(3)})
    parsed = records.parse_fixed_width(read_lines(files, lines))
    assert _rows(records.join_back(parsed, records.group_max(parsed))) == _rows(records.keep_last(parsed))


def test_parse_then_join_gives_the_line_back(spark):
    text = [l for l in _skewed_detail(4, 200) if len(l) == 71]
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": text})
    parsed = records.parse_fixed_width(read_lines(files, lines))
    joined = parsed.select(F.concat(*layout.DETAIL_FIELDS).alias("line")).collect()
    assert sorted(r["line"] for r in joined) == sorted(text)


def test_number_lines_is_dense_whatever_the_block_size(spark):
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": _skewed_detail(5, 500), "EACEMEX_20230524_2.txt": _skewed_detail(6, 300)})
    detail = read_lines(files, lines)
    results = [_rows(numbering.number_lines(detail, block).select("file_name", "line_no", "record_no")) for block in (1, 7, 64, 1 << 20)]
    assert all(r == results[0] for r in results)
    per_file = collections.defaultdict(list)
    for name, line_no, record_no in results[0]:
        per_file[name].append((line_no, record_no))
    for pairs in per_file.values():
        pairs.sort()
        assert [r for _, r in pairs] == list(range(1, len(pairs) + 1))


def test_limit_rows_keeps_each_files_first_lines(spark):
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": _skewed_detail(8, 50), "EACEMEX_20230524_2.txt": ["x" * 71] * 3})
    capped = numbering.limit_rows(read_lines(files, lines), 10, block_lines=4)
    counts = {r["file_name"]: r["count"] for r in capped.groupBy("file_name").count().collect()}
    assert counts == {"EACEMEX_20230524_1.txt": 10, "EACEMEX_20230524_2.txt": 3}
    assert numbering.limit_rows(read_lines(files, lines), None).count() == read_lines(files, lines).count()


def test_enumerate_rows_is_a_permutation_in_order(spark):
    df = spark.range(0, 2000, 1, 7).withColumn("k", (F.col("id") * 7919) % 2000)
    got = numbering.enumerate_rows(df, [F.col("k")]).collect()
    pairs = sorted((r["k"], int(r["row_num"])) for r in got)
    assert [n for _, n in pairs] == list(range(1, 2001))


def test_keep_last_lines_equals_keep_last_of_parsed_records(spark):
    files, lines = landing(spark, {"EACEMEX_20230524_1.txt": _skewed_detail(9), "EACEMEX_20230524_2.txt": _skewed_detail(9)})
    detail = read_lines(files, lines)
    slim = records.parse_fixed_width(records.keep_last_lines(detail))
    assert _rows(slim) == _rows(records.keep_last(records.parse_fixed_width(detail)))
