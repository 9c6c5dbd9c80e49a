"""Streaming sinks: every stream's rows count once, whatever else writes to the table."""

import datetime as dt

import pytest
from lockstep.streaming import jobs

SCHEMA = "k int, load_id int, at timestamp"


def land(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return spark.readStream.schema(SCHEMA).parquet(folder)


@pytest.mark.parametrize("kind", ["timestamp", "timestamp_ntz"])
def test_row_digest_sees_microseconds_and_no_session_zone(spark, kind):
    rows = spark.sql(f"select {kind} '2024-01-01 00:00:00.000001' as at union all select {kind} '2024-01-01 00:00:00.000002'")
    if kind == "timestamp":
        rows = spark.sql("select timestamp_micros(1700000000000001) as at union all select timestamp_micros(1700000000000002)")
    zone = spark.conf.get("spark.sql.session.timeZone")
    digests = []
    for z in ("UTC", "America/New_York"):
        spark.conf.set("spark.sql.session.timeZone", z)
        digests.append({r[0] for r in rows.select(jobs.row_hash(["at"])).collect()})
    spark.conf.set("spark.sql.session.timeZone", zone)
    assert len(digests[0]) == 2 and digests[0] == digests[1]
