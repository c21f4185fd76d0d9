"""The sensor lake accounts for every line, in whatever order files land."""

import pytest
from pyspark.sql import functions as F

from aeromaint.operators import sensors as SN
from aeromaint.plans import reference_sql as R
from aeromaint.plans import sensor_lake as LK
from aeromaint.sources import tables as T
from tests.compare import assert_frames_close, assert_same, duck


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_two_loads_in_any_order_equal_one(spark, data_root, scratch_dir, scale):
    folder = f"{data_root}/{scale}"
    lines = T.sensor_lines(spark, folder)
    late = F.pmod(F.xxhash64("file_name"), F.lit(3)) == 0
    LK.load_lines(spark, lines.where(late), scratch_dir)
    counts = LK.load_lines(spark, lines, scratch_dir)
    assert_same(counts, duck(folder), R.SENSOR_LAKE_COUNTS)
    assert counts.where("n_readings + n_rejected != n_lines").count() == 0
    assert_frames_close(LK.flights(spark, scratch_dir), SN.flight_summary(lines))
    assert_frames_close(LK.load_lines(spark, lines, scratch_dir), counts)

    day = LK.lake_table(spark, scratch_dir, "readings").where("day = '2023-03-01'")
    files = spark.read.parquet(f"{scratch_dir}/readings").inputFiles()
    assert len(day.select(F.input_file_name()).distinct().collect()) <= 2 < len(files)


def test_no_lines(spark, data_root, scratch_dir):
    lines = T.sensor_lines(spark, f"{data_root}/sf0.001").limit(0)
    assert LK.load_lines(spark, lines, f"{scratch_dir}/none").count() == 0
