"""The matrix kept current from a stream, with flights that change their day (made-up lines)."""

from pyspark.sql import functions as F

from aeromaint.operators import matrix as MX
from aeromaint.streaming import jobs as J
from tests import fixtures as FX
from tests.compare import assert_frames_close


def stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(folder)


def test_matrix_follows_flights_to_another_day(spark, scratch_dir):
    lines, util, log = FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark)
    feed, out = f"{scratch_dir}/feed", f"{scratch_dir}/out"
    # Without its first line, the flight of XY-BBB seems to belong to 2 March.
    late = F.col("file_name").contains("XY-BBB") & (F.col("line_no") == 1)
    for part in (lines.where(~late), lines.where(late)):
        part.coalesce(1).write.mode("append").parquet(feed)
        got = J.build_matrix_stream(spark, stream(spark, feed, lines.schema), util, log, out)
    want = spark.createDataFrame(FX.EXPECTED_MATRIX, got.schema)
    assert_frames_close(got, want)
    changes = spark.read.parquet(f"{out}/flight-days").where("file_name like '%XY-BBB%' and batch_id = 1")
    assert {(str(r["day"]), r["counts"]) for r in changes.collect()} == {("2015-03-02", False), ("2015-03-03", True)}
    # The second micro-batch touched the days of one aircraft only.
    assert [r[0] for r in spark.read.parquet(f"{out}/matrix").where("batch_id = 1").select("aircraft_id").distinct().collect()] == ["XY-BBB"]
    assert got.columns == MX.MATRIX_COLUMNS
