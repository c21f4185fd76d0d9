"""Sensor files of any size, as a Spark data source that reads ranges of bytes.

A file larger than ``rangeBytes`` is read by several tasks, and no file is ever
held as one value.  A range yields the lines that begin in it, numbered from 0;
``read_sensor_ranges`` turns these into line numbers of the file.

Which aircraft and days are wanted is an option of the source and is checked
against the listing, so other files are not opened.  It is no pushed filter:
Spark 4.1 keeps the files left by a filter with the source, and another query on
the same DataFrame would then miss the rest.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import io
import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from aeromaint.functions import parsing as P
from aeromaint.sources import workspace as W

FORMAT = "sensor_ranges"
RANGE_BYTES = 128 * 1024 * 1024
LINES_AT_ONCE = 10_000
COLUMNS = "file_name string, landed_at timestamp, range_start long, place long, line string"


@dataclass
class ByteRange(InputPartition):
    file_name: str
    landed_at: dt.datetime
    start: int
    end: int


class RangeReader(DataSourceReader):
    def __init__(self, options: dict[str, str]) -> None:
        self.folder = options["path"]
        self.glob = options.get("glob", "*.csv")
        self.range_bytes = int(options.get("range_bytes", RANGE_BYTES))
        self.least_ranges = int(options.get("least_ranges", 1))
        self.wanted = json.loads(options.get("wanted", "{}"))

    def _is_wanted(self, name: str) -> bool:
        parts = {"aircraft": name[P.AIRCRAFT_OFFSET:P.AIRCRAFT_OFFSET + P.AIRCRAFT_LENGTH],
                 "days": name[:P.NAME_DAY_LENGTH]}
        return all(self.wanted.get(kind) is None or part in self.wanted[kind] for kind, part in parts.items())

    def partitions(self) -> list[ByteRange]:
        store, root = W.file_system(self.folder)
        ranges = []
        for info in store.get_file_info(fs.FileSelector(root)):
            name = info.base_name
            if not info.is_file or name[0] in "._" or not fnmatch.fnmatchcase(name, self.glob):
                continue
            count = -(-info.size // self.range_bytes)  # an empty file has no lines
            cuts = [*range(0, count * self.range_bytes, self.range_bytes), info.size]
            if count >= self.least_ranges and self._is_wanted(name):
                ranges += [ByteRange(name, info.mtime, a, b) for a, b in zip(cuts, cuts[1:])]
        return ranges

    def read(self, partition: ByteRange | None) -> Iterator[pa.RecordBatch]:
        if partition is None:  # no file is wanted
            return
        store, root = W.file_system(self.folder)
        with store.open_input_file(f"{root}/{partition.file_name}") as opened:
            lines = _lines_from(opened, partition.start, partition.end)
            place, found = 0, []
            for line in lines:
                found.append(line)
                if len(found) == LINES_AT_ONCE:
                    yield _batch(partition, place, found)
                    place, found = place + len(found), []
            if found:
                yield _batch(partition, place, found)


def _lines_from(opened: pa.NativeFile, start: int, end: int) -> Iterator[str]:
    """The lines that begin from ``start`` up to ``end``, without their ends."""
    at = max(start - 1, 0)
    opened.seek(at)
    file = io.BufferedReader(opened, 1 << 20)
    if start:
        at += len(file.readline())  # the range before has this one
    while at < end:
        line = file.readline()
        if not line:  # the file got shorter since it was listed
            return
        at += len(line)
        if line.endswith(b"\n"):
            line = line[:-1].removesuffix(b"\r")
        yield line.decode(errors="replace")


def _batch(of: ByteRange, first_place: int, lines: list[str]) -> pa.RecordBatch:
    n = len(lines)
    same = [(of.file_name, pa.string()), (of.landed_at, pa.timestamp("us", "UTC")), (of.start, pa.int64())]
    return pa.RecordBatch.from_arrays(
        [*(pa.array([value] * n, kind) for value, kind in same),
         pa.array(range(first_place, first_place + n), pa.int64()), pa.array(lines, pa.string())],
        names=[c.split()[0] for c in COLUMNS.split(", ")])


class SensorRanges(DataSource):
    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema) -> RangeReader:
        return RangeReader(dict(self.options))


def read_sensor_ranges(spark: SparkSession, folder: str, aircraft: list[str] | None = None,
                       days: list[dt.date] | None = None, glob: str = "*.csv",
                       range_bytes: int = RANGE_BYTES) -> DataFrame:
    """(file_name, line_no, line, landed_at) of the files named for any of ``aircraft`` and ``days``; None: for all.

    The lines in earlier ranges are counted first, which reads only files that
    have several.
    """
    spark.dataSource.register(SensorRanges)
    wanted = {"aircraft": aircraft, "days": days and [day.strftime("%d%m%y") for day in days]}

    def ranges(least_ranges: int) -> DataFrame:
        return spark.read.format(FORMAT).options(
            glob=glob, range_bytes=range_bytes, least_ranges=least_ranges, wanted=json.dumps(wanted)).load(folder)

    counts = ranges(2).groupBy("file_name", "range_start").agg(F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("range_start").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("file_name", "range_start", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return ranges(1).join(before, ["file_name", "range_start"], "left").select(
        "file_name", (F.col("place") + F.coalesce("before", F.lit(0))).cast("int").alias("line_no"), "line",
        F.col("landed_at").cast("timestamp_ntz").alias("landed_at"))
