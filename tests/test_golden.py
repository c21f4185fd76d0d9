"""The hand-checked fleet of ``fixtures`` through the batch jobs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from aeromaint.operators import matrix as MX
from aeromaint.operators import model as MD
from aeromaint.operators import scoring as SC
from aeromaint.operators import sensors as SN
from tests import fixtures as FX


def _matrix_rows(df):
    return sorted(tuple(r) for r in df.select(*MX.MATRIX_COLUMNS).collect())


def test_matrix_matches_hand_computed_rows(spark):
    m = MX.build_matrix(FX.sensor_lines(spark), FX.utilization(spark), FX.maintenance(spark))
    assert _matrix_rows(m) == FX.EXPECTED_MATRIX


def test_header_binding_by_name_not_position(spark):
    swapped = {
        name: [";".join(reversed(line.split(";"))) for line in lines]
        for name, lines in FX.SENSOR_FILES.items()
    }
    lines = FX.sensor_lines(spark, swapped, header="value;date")
    m = MX.build_matrix(lines, FX.utilization(spark), FX.maintenance(spark))
    assert _matrix_rows(m) == FX.EXPECTED_MATRIX


def test_extra_columns_change_nothing(spark):
    wider = {name: [line + ";TAX" for line in lines] for name, lines in FX.SENSOR_FILES.items()}
    lines = FX.sensor_lines(spark, wider, header="date;value;phase")
    m = MX.build_matrix(lines, FX.utilization(spark), FX.maintenance(spark))
    assert _matrix_rows(m) == FX.EXPECTED_MATRIX


def test_repeated_rows_change_nothing(spark):
    lines = FX.sensor_lines(spark)
    util = FX.utilization(spark)
    log = FX.maintenance(spark)
    m = MX.build_matrix(lines.unionByName(lines), util, log.unionByName(log))
    assert _matrix_rows(m) == FX.EXPECTED_MATRIX


def test_unusable_values_and_first_line_rules(spark):
    files = {
        # made-up sensor files with dirty cells
        "010315-AAA-BBB-2001-XY-DDD.csv": ["", "2015-03-01 08:00:00.000; 10 ", "2015-03-01 08:01:00.000;NaN",
                                           "2015-03-01 08:02:00.000;1,5", "2015-03-01 08:03:00.000;--",
                                           "2015-03-01 08:04:00.000;ERR", "2015-03-01 08:05:00.000;20"],
        "010315-AAA-BBB-2002-XY-DDD.csv": ["garbage;5"],
        "010315-AAA-BBB-2003-XY-DDD.csv": ["2015-03-01 09:00:00.000;"],
    }
    flights = {r["file_name"]: r for r in SN.flight_summary(FX.sensor_lines(spark, files)).collect()}
    f1 = flights["010315-AAA-BBB-2001-XY-DDD.csv"]
    assert (f1["n_values"], f1["flight_avg"], f1["first_day"]) == (2, 15.0, dt.date(2015, 3, 1))
    f2 = flights["010315-AAA-BBB-2002-XY-DDD.csv"]
    assert (f2["n_values"], f2["first_day"]) == (1, None)
    f3 = flights["010315-AAA-BBB-2003-XY-DDD.csv"]
    assert (f3["n_values"], f3["flight_avg"]) == (0, None)
    reasons = {
        (r["file_name"][15:19], r["line_no"]): r["reason"]
        for r in SN.quarantine_sensor_lines(FX.sensor_lines(spark, files)).collect()
    }
    assert reasons[("2001", 1)] == "empty_line"
    assert reasons[("2001", 3)] == "bad_value"
    assert reasons[("2003", 1)] == "empty_value"
    assert ("2001", 2) not in reasons


def test_request_statuses_and_features(spark):
    feats = SC.request_features(FX.requests(spark), FX.sensor_lines(spark), FX.utilization(spark))
    got = {r["requestid"]: r for r in feats.collect()}
    for rid, _, _, status in FX.REQUESTS:
        assert got[rid]["status"] == status, rid
    first = got[1]
    assert (first["FH"], first["FC"], first["DM"], first["SensorAVG"]) == (4.0, 3, 15, 40.0)
    assert got[2]["day"] == dt.date(2015, 3, 1)


def test_strict_mode_names_first_refusal(spark):
    feats = SC.request_features(FX.requests(spark), FX.sensor_lines(spark), FX.utilization(spark))
    with pytest.raises(SC.RequestRefused, match="request 3 .*no_sensor_data"):
        SC.require_all_ok(SC.request_status(feats))


def test_typed_load_drops_and_counts_bad_rows(spark):
    raw = spark.createDataFrame(
        [("1.5", "3.0", "2", "7.5", "Maintenance"), ("x", "1", "1", "1", "NonMaintenance"),
         ("1", "9999999999", "1", "1", "NonMaintenance"), ("2", "-2.7", "0", "NaN", "Maintenance")],
        "FH string, FC string, DM string, SensorAVG string, label string",
    )
    typed, dropped = MD.load_typed(raw)
    assert dropped == 3
    assert [tuple(r) for r in typed.collect()] == [(1.5, 3, 2, 7.5, "Maintenance")]


def test_classify_with_planted_rule(spark):
    # A made-up matrix whose label follows FC exactly, so the tree must learn it.
    rows = [
        (f"XY-{i % 7:03d}", dt.date(2015, 1, 1) + dt.timedelta(days=i), float(i % 5), i % 6, i % 11,
         50.0 + i % 13, "Maintenance" if 2 <= i % 6 <= 3 else "NonMaintenance")
        for i in range(600)
    ]
    matrix = spark.createDataFrame(
        rows, "aircraft_id string, day date, FH double, FC bigint, DM bigint, SensorAVG double, label string"
    )
    trained = MD.train_and_validate(matrix, seed=7)
    metrics = MD.validation_metrics(trained).first()
    assert metrics["accuracy"] == 1.0
    assert metrics["weighted_recall"] == metrics["accuracy"]
    scored = MD.predict(trained.model, matrix.drop("label"))
    assert scored.where(F.col("verdict").isNull()).count() == 0


def test_quarantine_and_usable_lines_partition_the_data_lines(spark):
    lines = FX.sensor_lines(spark)
    bad = {(r[0], r[1]) for r in SN.quarantine_sensor_lines(lines).select("file_name", "line_no").collect()}
    good = {(r[0], r[1]) for r in SN.usable_sensor_lines(lines).select("file_name", "line_no").collect()}
    body = {(r[0], r[1]) for r in lines.where("line_no >= 1").select("file_name", "line_no").collect()}
    assert bad | good == body and not bad & good
    assert bad == {("010315-BBB-AAA-1002-XY-AAA.csv", 2)}


def test_file_catalog_counts_lines_and_copies(spark):
    files = {"010315-AAA-BBB-3001-XY-EEE.csv": ["2015-03-01 08:00:00.000;1", "2015-03-01 08:01:00.000;2"]}
    lines = FX.sensor_lines(spark, files)
    # The same file recorded twice, plus a made-up file whose header line is missing.
    headless = spark.createDataFrame(
        [("31021x-AAA-BBB-3002-XY-EEE.csv", 1, "2015-03-01 09:00:00.000;5", FX.LANDED)],
        "file_name string, line_no int, line string, landed_at timestamp_ntz")
    cat = {r["file_name"]: r for r in SN.sensor_file_catalog(lines.unionByName(lines).unionByName(headless)).collect()}
    a = cat["010315-AAA-BBB-3001-XY-EEE.csv"]
    assert (a["header"], a["has_date_value"], a["n_lines"], a["n_repeated"], a["name_ok"]) == (
        "date;value", True, 2, 3, True)
    b = cat["31021x-AAA-BBB-3002-XY-EEE.csv"]
    assert (b["header"], b["has_date_value"], b["n_lines"], b["n_repeated"], b["name_ok"]) == (
        None, False, 1, 0, False)


def test_work_folders_live_under_the_session_checkpoint_folder(spark):
    from aeromaint.sources import workspace as W

    root = W.checkpoint_root(spark)
    assert root.rstrip("/") in W.new_folder(spark, "x")
    assert W.new_folder(spark, "x") != W.new_folder(spark, "x")
    assert W.job_folder(spark, "x") == W.job_folder(spark, "x")
