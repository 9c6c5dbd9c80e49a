"""The JDBC range reader's arguments, checked with a stand-in reader (no database is contacted)."""

from lockstep.sources import jdbc

# Made-up connection details for the test; nothing connects to them.
URL = "jdbc:example://db.invalid:1433;database=sales"
PROPS = jdbc.connection_properties("reader", "not-a-real-secret", "org.example.Driver")


class FakeRow(tuple):
    pass


class FakeFrame:
    def __init__(self, row):
        self.row = row

    def first(self):
        return FakeRow(self.row)


class FakeReader:
    def __init__(self, bounds):
        self.calls = []
        self.bounds = bounds

    def jdbc(self, url, table, **kwargs):
        self.calls.append((url, table, kwargs))
        return FakeFrame(self.bounds) if table.startswith("(SELECT MIN(") else "frame"


class FakeSpark:
    def __init__(self, bounds):
        self.read = FakeReader(bounds)


def test_bounds_come_from_one_pushed_down_query_and_ranges_cover_them():
    spark = FakeSpark((10, 50))
    assert jdbc.read_ranges(spark, URL, "dbo.customers", PROPS, "customer_id", num_partitions=8) == "frame"
    (_, bounds_sql, _), (url, table, kw) = spark.read.calls
    assert bounds_sql == "(SELECT MIN(customer_id) AS lo, MAX(customer_id) AS hi FROM dbo.customers) bounds"
    assert (url, table) == (URL, "dbo.customers")
    assert kw["column"] == "customer_id" and kw["lowerBound"] == 10 and kw["upperBound"] == 51
    assert kw["numPartitions"] == 8 and kw["properties"]["user"] == "reader"


def test_narrow_ranges_use_fewer_partitions_and_empty_tables_read_plainly():
    spark = FakeSpark((5, 7))
    jdbc.read_ranges(spark, URL, "t", PROPS, "id", num_partitions=8)
    assert spark.read.calls[-1][2]["numPartitions"] == 3
    empty = FakeSpark((None, None))
    jdbc.read_ranges(empty, URL, "t", PROPS, "id")
    assert "column" not in empty.read.calls[-1][2]
