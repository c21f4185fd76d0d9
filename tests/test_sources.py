"""Source readers: connection settings stay with the caller, partitioned reads."""

import pytest

from aeromaint.sources import databases as DB
from aeromaint.sources import tables as T


def test_jdbc_source_keeps_caller_settings():
    # Made-up connection settings for the test.
    src = DB.jdbc_source("jdbc:postgresql://db.example/warehouse", "public.aircraftutilization",
                         user="reader", password="not-a-real-secret", partition_column="timeid_num",
                         lower_bound=0, upper_bound=1000, num_partitions=16)
    assert src.options["url"].startswith("jdbc:postgresql://")
    assert src.options["dbtable"] == "public.aircraftutilization"
    assert (src.partition_column, src.num_partitions) == ("timeid_num", 16)


def test_partitioned_jdbc_read_needs_bounds(spark):
    src = DB.Source("jdbc", {"url": "jdbc:none", "dbtable": "t"}, partition_column="id")
    with pytest.raises(ValueError, match="bounds"):
        DB.read_source(spark, src)


def test_file_sources_read_the_tables(spark, data_root):
    folder = f"{data_root}/sf0.001"
    src = DB.Source("parquet", {"path": T.table_path(folder, "aircraftutilization")})
    util = DB.read_utilization(spark, src)
    assert util.columns == DB.UTILIZATION_COLUMNS
    assert util.count() == T.utilization(spark, folder).count()
    log = DB.read_maintenance_log(spark, DB.Source("parquet", {"path": T.table_path(folder, "maintenanceevents")}))
    assert log.columns == DB.MAINTENANCE_COLUMNS
