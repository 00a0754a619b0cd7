"""Split bounds of parallel relational reads, checked with a stand-in reader (no database runs)."""

from feedloom.sources.jdbc import read_jdbc


class _Reader:
    def __init__(self, bounds):
        self.bounds = bounds
        self.calls = []

    def jdbc(self, url, table, column=None, lowerBound=None, upperBound=None, numPartitions=None, properties=None):
        self.calls.append(dict(table=table, column=column, lower=lowerBound, upper=upperBound, parts=numPartitions))
        return self

    def first(self):
        return self.bounds


class _Session:
    def __init__(self, bounds):
        self.read = _Reader(bounds)


def test_split_read_covers_the_whole_id_range():
    spark = _Session({"lo": 5, "hi": 1004})
    read_jdbc(spark, "jdbc:x", "audit", split_column="audit_id", partitions=16)
    bounds_query, split = spark.read.calls
    assert "MIN(audit_id)" in bounds_query["table"] and "MAX(audit_id)" in bounds_query["table"]
    assert (split["column"], split["lower"], split["upper"], split["parts"]) == ("audit_id", 5, 1005, 16)


def test_empty_table_is_read_whole():
    spark = _Session({"lo": None, "hi": None})
    read_jdbc(spark, "jdbc:x", "audit", split_column="audit_id")
    assert spark.read.calls[-1]["column"] is None


def test_without_split_column_one_read():
    spark = _Session(None)
    read_jdbc(spark, "jdbc:x", "audit")
    assert len(spark.read.calls) == 1 and spark.read.calls[0]["table"] == "audit"
