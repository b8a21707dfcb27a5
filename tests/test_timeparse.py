"""The milestone parse rule against written-out values."""

import datetime as dt

from tradewind.functions.timeparse import parse_milestone

EXPECTED = {
    "2021-03-04 10:00:00": dt.datetime(2021, 3, 4, 10),
    " 2021-03-04 ": dt.datetime(2021, 3, 4),
    "2024-02-29 23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
    "2021-03-04 10:00:00\n": None,
    "2021-03-04\n": None,
    "2021-02-30 10:00:00": None,
    "2021-03-04 24:00:00": None,
    "2021-3-4 10:00:00": None,
    "2021-03-04T10:00:00Z": None,
    "2021/03/04 10:00": None,
    "20210304": None,
    "NA": None,
    "": None,
}


def test_written_out_values(spark):
    df = spark.createDataFrame([(t,) for t in EXPECTED], "t string")
    assert {r["t"]: r["p"] for r in df.select("t", parse_milestone("t").alias("p")).collect()} == EXPECTED
