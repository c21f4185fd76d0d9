"""A small hand-checked fleet: sensor files, utilization and a maintenance log.

All content is made up for the tests.  Each row pins one rule: the horizon
edges, the mean of flight means, truncation before summing, flights that
cross midnight and refused requests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

# file name -> lines after the header "date;value", in file order
SENSOR_FILES = {
    "010315-AAA-BBB-1001-XY-AAA.csv": [
        "2015-03-01 08:00:00.000;10", "2015-03-01 08:05:00.000;20", "2015-03-01 08:10:00.000;30",
    ],
    "010315-BBB-AAA-1002-XY-AAA.csv": ["2015-03-01 23:55:00.000;60", "2015-03-02 00:05:00.000;"],
    "020315-AAA-BBB-1003-XY-AAA.csv": ["2015-03-02 09:00:00.000;50"],
    "090315-AAA-BBB-1004-XY-AAA.csv": ["2015-03-09 18:00:00.000;70"],
    "100315-AAA-BBB-1005-XY-AAA.csv": ["2015-03-10 09:00:00.000;80"],
    "020315-AAA-BBB-1006-XY-BBB.csv": ["2015-03-03 00:05:00.000;4", "2015-03-02 23:55:00.000;6"],
    "010315-AAA-BBB-1007-XY-CCC.csv": ["2015-03-01 12:00:00.000;9"],
}

UTILIZATION = [
    ("XY-AAA", "2015-03-01", "2.5", "1", "10.9"),
    ("XY-AAA", "2015-03-01", "1.5", "2", "5.9"),
    ("XY-AAA", "2015-03-02", "3.0", "1", "0"),
    ("XY-AAA", "2015-03-05", "6.0", "2", "0"),
    ("XY-AAA", "2015-03-09", "2.0", "1", "30"),
    ("XY-AAA", "2015-03-10", "1.0", "1", "0"),
    ("XY-BBB", "2015-03-03", "5.0", "2", "7"),
]

# The kind Revision and the subsystem 2100 must not qualify.
MAINTENANCE = [
    (1, "XY-AAA", "2015-03-09 06:00:00", "3453", "Delay"),
    (2, "XY-AAA", "2015-03-09 23:59:59", "3453", "Safety"),
    (3, "XY-AAA", "2015-03-03 10:00:00", "3453", "Revision"),
    (4, "XY-BBB", "2015-03-04 10:00:00", "2100", "AircraftOnGround"),
    (5, "XY-CCC", "2015-03-02 10:00:00", "3453", "AircraftOnGround"),
]

EXPECTED_MATRIX = [
    ("XY-AAA", dt.date(2015, 3, 1), 4.0, 3, 15, 40.0, "NonMaintenance"),
    ("XY-AAA", dt.date(2015, 3, 2), 3.0, 1, 0, 50.0, "Maintenance"),
    ("XY-AAA", dt.date(2015, 3, 9), 2.0, 1, 30, 70.0, "Maintenance"),
    ("XY-AAA", dt.date(2015, 3, 10), 1.0, 1, 0, 80.0, "NonMaintenance"),
    ("XY-BBB", dt.date(2015, 3, 3), 5.0, 2, 7, 5.0, "NonMaintenance"),
]

REQUESTS = [
    (1, "XY-AAA", "01-03-15", "ok"),
    (2, "XY-AAA", "1-3-15", "ok"),
    (3, "XY-AAA", "05-03-15", "no_sensor_data"),
    (4, "XY-CCC", "01-03-15", "no_utilization"),
    (5, "XY-ZZZ", "01-03-15", "no_utilization"),
    (6, "XY-AAA", "31-02-15", "bad_date"),
    (7, "XY-BBB", "03-03-15", "no_sensor_data"),
]

LANDED = dt.datetime(2015, 3, 11, 12, 0, 0)


def sensor_lines(spark: SparkSession, files: dict[str, list[str]] | None = None,
                 header: str = "date;value") -> DataFrame:
    rows = []
    for name, lines in (SENSOR_FILES if files is None else files).items():
        rows.append((name, 0, header, LANDED))
        rows.extend((name, i + 1, line, LANDED) for i, line in enumerate(lines))
    return spark.createDataFrame(rows, "file_name string, line_no int, line string, landed_at timestamp_ntz")


def utilization(spark: SparkSession, rows=None) -> DataFrame:
    data = [
        (a, dt.date.fromisoformat(d), Decimal(h), Decimal(c), Decimal(m), 0, 0)
        for a, d, h, c, m in (UTILIZATION if rows is None else rows)
    ]
    return spark.createDataFrame(
        data,
        "aircraftid string, timeid date, flighthours decimal(9,2), flightcycles decimal(7,2), "
        "delayedminutes decimal(9,2), delays int, cancellations int",
    )


def maintenance(spark: SparkSession, rows=None) -> DataFrame:
    data = [
        (i, a, "ZZZ", s, dt.datetime.fromisoformat(t), 1.0, k)
        for i, a, t, s, k in (MAINTENANCE if rows is None else rows)
    ]
    return spark.createDataFrame(
        data,
        "maintenanceid bigint, aircraftregistration string, airport string, subsystem string, "
        "starttime timestamp_ntz, duration double, kind string",
    )


def requests(spark: SparkSession) -> DataFrame:
    data = [(i, a, d, dt.datetime(2015, 3, 11, 8, 0, i)) for i, a, d, _ in REQUESTS]
    return spark.createDataFrame(
        data, "requestid bigint, aircraft string, date string, requested_at timestamp_ntz"
    )
