"""Sensor files: from raw lines to readings, flights and daily averages.

A sensor file is one flight.  Its lines arrive as rows
``(file_name, line_no, line, landed_at)``; line 0 is a ``;``-separated header
that names the fields, so every later line is bound to the header by name,
never by position.  Files recorded more than once repeat their rows exactly.

Plan shape for the flight aggregation, the widest operation of the engine:

1. The lines are dealt by file_name, the only step that moves them.  Lines of
   a file lie together in the source, so they travel together and compress well.
2. Each file is read in line order.  The header comes first and tells where
   the fields are, and a line with the number of the one before is a copy.
   Tasks hold a sorted part of the lines, which spills, and no table of lines.
3. Per-file figures are hash aggregates (min_by, count, sum, min, max) of the
   rows as they lie, without another shuffle; no group is ever collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.functions import parsing as P

LINE_COLUMNS = ["file_name", "line_no", "line", "landed_at"]


def dedupe_sensor_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); exact copies collapse to one.

    Rows that share (file_name, line_no) are exact copies, so grouping on the
    name, number and text keeps one row per line.  The landing time rides
    along as a ``min`` (the same value in every copy), which keeps the step a
    hash aggregation with a map-side partial step, and which Catalyst drops
    from the shuffle when a job does not use it.
    """
    return lines.groupBy("file_name", "line_no", "line").agg(F.min("landed_at").alias("landed_at"))


def _field_places(header: str) -> list[Column]:
    """The places of the date and the value field that a header names."""
    return [P.field_position(header, S.SENSOR_SEPARATOR, S.DATE_FIELD).alias("date_at"),
            P.field_position(header, S.SENSOR_SEPARATOR, S.VALUE_FIELD).alias("value_at")]


def bind_fields(lines: DataFrame) -> DataFrame:
    """Every line once, with its file's header and the date and value fields.

    Adds ``header``, ``date_text`` and ``value_text``; both fields are null
    when the header does not name them or the line has too few pieces.  Rows
    that share (file_name, line_no) are exact copies, and one of them stays.
    """
    in_order = Window.partitionBy("file_name").orderBy("line_no")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The places are looked up in header lines only, once per file.
    is_header = F.col("line_no") == 0
    places = F.when(is_header, F.struct(*_field_places("line")))
    read = lines.withColumn("places", places).select(
        *lines.columns,
        F.first(F.when(is_header, F.col("line")), ignorenulls=True).over(so_far).alias("header"),
        F.first("places", ignorenulls=True).over(so_far).alias("places"),
        F.lag("line_no").over(in_order).alias("line_before"),
    )
    fields = F.split(F.col("line"), S.SENSOR_SEPARATOR, -1)
    return read.where(~F.col("line_before").eqNullSafe(F.col("line_no"))).select(
        *lines.columns, "header",
        F.try_element_at(fields, F.col("places.date_at")).alias("date_text"),
        F.try_element_at(fields, F.col("places.value_at")).alias("value_text"),
    )


def _is_body(line_no: Column | None = None) -> Column:
    return (line_no if line_no is not None else F.col("line_no")) >= 1


def sensor_readings(lines: DataFrame) -> DataFrame:
    """Typed readings: one row per non-empty data line, fields bound by name."""
    return typed_readings(bind_fields(lines))


def typed_readings(bound: DataFrame) -> DataFrame:
    """``sensor_readings`` of lines that ``bind_fields`` has read."""
    return bound.where(_is_body() & (F.col("line") != "")).select(
        "file_name",
        "line_no",
        P.aircraft_from_filename("file_name").alias(S.AIRCRAFT),
        "date_text",
        P.parse_reading_time("date_text").alias("reading_time"),
        P.usable_value("value_text").alias("value"),
    )


def fields_once(lines: DataFrame) -> DataFrame:
    """The typed fields of every line, once per (file_name, line_no); no text is kept.

    ``filled_no`` is the number of a line that has text after the header.
    """
    return bind_fields(lines).select(
        "file_name", "line_no", "landed_at",
        F.when(_is_body() & (F.col("line") != ""), F.col("line_no")).alias("filled_no"),
        P.usable_value("value_text").alias("value"),
        P.parse_reading_time("date_text").alias("reading_time"),
    )


def _first_day() -> Column:
    return F.min_by(F.to_date("reading_time"), "filled_no")


def flight_profile(lines: DataFrame) -> DataFrame:
    """Everything known about each flight, one row per distinct file_name.

    Columns: file_name, aircraft_id, name_day, first_day, n_values,
    sum_values, flight_avg, earliest_reading, last_reading, landed_at.
    ``first_day`` is the day of the date field of the first non-empty line
    after the header.  Queries select the columns they need and Catalyst
    prunes the unused aggregates.
    """
    body = _is_body()
    # min_by over a date keeps every aggregation buffer fixed-width, so the
    # per-file step is a hash aggregation with a map-side partial step.
    per_file = fields_once(lines).groupBy("file_name").agg(
        _first_day().alias("first_day"),
        F.count(F.when(body, F.col("value"))).alias("n_values"),
        F.sum(F.when(body, F.col("value"))).alias("sum_values"),
        F.min(F.when(body, F.col("reading_time"))).alias("earliest_reading"),
        F.max(F.when(body, F.col("reading_time"))).alias("last_reading"),
        F.min("landed_at").alias("landed_at"),
    )
    return per_file.select(
        "file_name",
        P.aircraft_from_filename("file_name").alias(S.AIRCRAFT),
        P.day_from_filename("file_name").alias("name_day"),
        "first_day",
        "n_values",
        "sum_values",
        (F.col("sum_values") / F.col("n_values")).alias("flight_avg"),
        "earliest_reading",
        "last_reading",
        "landed_at",
    )


FLIGHT_COLUMNS = ["file_name", S.AIRCRAFT, "name_day", "first_day", "n_values", "flight_avg"]


def flight_summary(lines: DataFrame) -> DataFrame:
    """One row per flight: aircraft, name day, first-line day, usable count, mean."""
    return flight_profile(lines).select(*FLIGHT_COLUMNS)


def dated_flights(flights: DataFrame, day_from: str = "first_day") -> DataFrame:
    """Flights that carry a day and a mean, keyed by (aircraft_id, day).

    ``day_from`` picks how a flight is dated: ``first_day`` (its first data
    line, used to build the training matrix) or ``name_day`` (its file name,
    used to answer scoring requests).
    """
    return flights.where(F.col(day_from).isNotNull() & F.col("flight_avg").isNotNull()).withColumn(
        S.DAY, F.col(day_from)
    )


def daily_sensor_avg(flights: DataFrame, day_from: str = "first_day") -> DataFrame:
    """Mean of the flight means per aircraft-day, each flight weighted equally."""
    return (
        dated_flights(flights, day_from)
        .groupBy(S.AIRCRAFT, S.DAY)
        .agg(F.avg("flight_avg").alias("SensorAVG"), F.count("*").alias("n_flights"))
    )


def pooled_vs_flight_mean(profile: DataFrame) -> DataFrame:
    """Per-flight-weighted daily mean beside the mean of all readings pooled."""
    return (
        dated_flights(profile)
        .groupBy(S.AIRCRAFT, S.DAY)
        .agg(
            F.avg("flight_avg").alias("SensorAVG"),
            (F.sum("sum_values") / F.sum("n_values")).alias("pooled_avg"),
        )
        .withColumn("differs", F.abs(F.col("SensorAVG") - F.col("pooled_avg")) > F.lit(1e-6))
    )


def quarantine_sensor_lines(lines: DataFrame) -> DataFrame:
    """Data lines that cannot contribute a reading, with the first reason that applies."""
    return rejected_lines(bind_fields(lines))


def rejected_lines(bound: DataFrame) -> DataFrame:
    """``quarantine_sensor_lines`` of lines that ``bind_fields`` has read."""
    bad = bound.where(_is_body()).where(P.usable_value("value_text").isNull())
    reason = (
        F.when(F.col("line") == "", F.lit("empty_line"))
        .when(F.col("value_text").isNull(), F.lit("no_value_field"))
        .when(P.trim_space("value_text") == "", F.lit("empty_value"))
        .otherwise(F.lit("bad_value"))
    )
    return bad.select("file_name", "line_no", "line", reason.alias("reason"))


def usable_sensor_lines(lines: DataFrame) -> DataFrame:
    """The complement of ``quarantine_sensor_lines`` among data lines."""
    bound = bind_fields(lines).where(_is_body())
    return bound.where(P.usable_value("value_text").isNotNull()).select(*LINE_COLUMNS)


def sensor_file_catalog(lines: DataFrame) -> DataFrame:
    """Per file: header, whether it names date and value, line and repeat counts,
    whether the name is well formed, and when the file first landed.

    As in ``bind_fields``, files are read in line order, where copies lie together,
    so that no task holds a table of lines.  Of the texts only headers are moved.
    """
    header = F.when(F.col("line_no") == 0, F.col("line")).alias("header")
    before = F.lag(F.struct("line_no")).over(Window.partitionBy("file_name").orderBy("line_no"))
    read = lines.select("file_name", "line_no", "landed_at", header).withColumn(
        "is_copy", before.eqNullSafe(F.struct("line_no")))
    per_file = read.groupBy("file_name").agg(
        F.max("header").alias("header"),
        F.count(F.when(_is_body() & ~F.col("is_copy"), True)).alias("n_lines"),
        F.count(F.when(F.col("is_copy"), True)).alias("n_repeated"),
        F.min("landed_at").alias("landed_at"),
    ).select("*", *_field_places("header"))
    has_date_value = F.col("date_at").isNotNull() & F.col("value_at").isNotNull()
    name = F.col("file_name")
    name_ok = (F.length(name) == 30) & name.endswith(".csv") & P.day_from_filename(name).isNotNull()
    return per_file.select(
        "file_name",
        "header",
        has_date_value.alias("has_date_value"),
        "n_lines",
        "n_repeated",
        name_ok.alias("name_ok"),
        "landed_at",
    )


def flight_day_mismatches(profile: DataFrame) -> DataFrame:
    """Flights whose name day, first-line day and earliest-line day disagree."""
    earliest_day = F.to_date("earliest_reading")
    days = [F.col("name_day"), F.col("first_day"), earliest_day]
    all_known = days[0].isNotNull() & days[1].isNotNull() & days[2].isNotNull()
    differ = (days[0] != days[1]) | (days[1] != days[2]) | (days[0] != days[2])
    return profile.where(all_known & differ).select(
        "file_name", S.AIRCRAFT, "name_day", "first_day", earliest_day.alias("earliest_day")
    )


def sensor_landing_lag(profile: DataFrame) -> DataFrame:
    """Seconds from a flight's last usable reading time to the landing of its file."""
    return profile.select(
        "file_name",
        S.AIRCRAFT,
        "last_reading",
        "landed_at",
        F.timestamp_diff("SECOND", F.col("last_reading"), F.col("landed_at")).alias("lag_seconds"),
    )


def flights_per_aircraft(lines: DataFrame) -> DataFrame:
    """Distinct flights per aircraft, counted exactly.

    The (aircraft, file) pairs are deduplicated map-side before the shuffle,
    so only one row per file per task moves, and the final count per
    aircraft is again a partial aggregation, safe for a hot aircraft.
    """
    return (
        lines.select(P.aircraft_from_filename("file_name").alias(S.AIRCRAFT), "file_name")
        .distinct()
        .groupBy(S.AIRCRAFT)
        .agg(F.count("*").alias("est_flights"))
    )


# Relative accuracy of the quantile sketches: a rank error of at most
# n / QUANTILE_ACCURACY, well inside one percent.
QUANTILE_ACCURACY = 10_000


# Size of the sketch kept of each flight's readings.  Days of fewer readings give
# their exact median; beyond that its rank is off by about n / 400.
SKETCH_SIZE = 1_000


def daily_sensor_median(lines: DataFrame) -> DataFrame:
    """Approximate median of all usable readings per aircraft-day.

    Readings are dated by their flight's first-line day, the same grouping
    as ``daily_sensor_avg``.  One pass takes each flight's day together with a
    sketch of its readings, and only the sketches are merged by day.  Sketches
    sample at random, so large days may give a neighbouring reading when run again.
    """
    value = F.when(_is_body(), F.col("value"))
    flights = fields_once(lines).groupBy("file_name").agg(
        _first_day().alias(S.DAY),
        F.count(value).alias("n_values"),
        F.kll_sketch_agg_double(value, SKETCH_SIZE).alias("sketch"),
    )
    return (
        flights.where(F.col(S.DAY).isNotNull() & (F.col("n_values") > 0))
        .groupBy(P.aircraft_from_filename("file_name").alias(S.AIRCRAFT), S.DAY)
        .agg(F.sum("n_values").alias("n_values"), F.kll_merge_agg_double("sketch", SKETCH_SIZE).alias("sketch"))
        .select(S.AIRCRAFT, S.DAY, "n_values",
                F.kll_sketch_get_quantile_double("sketch", F.lit(0.5)).alias("median_value"))
    )


def sensor_quantiles_by_aircraft(readings: DataFrame) -> DataFrame:
    """Approximate median, 95th and 99th percentile of each aircraft's readings."""
    q = F.percentile_approx("value", [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    return (
        readings.where(F.col("value").isNotNull())
        .groupBy(S.AIRCRAFT)
        .agg(F.count("*").alias("n_values"), q.alias("q"))
        .select(
            S.AIRCRAFT,
            "n_values",
            F.col("q")[0].alias("p50"),
            F.col("q")[1].alias("p95"),
            F.col("q")[2].alias("p99"),
        )
    )


def sensor_drift_by_month(flights: DataFrame) -> DataFrame:
    """Per aircraft and calendar month of the first-line day: flights, and the
    mean, spread and range of their flight means, to spot a drifting sensor."""
    dated = dated_flights(flights)
    return dated.groupBy(S.AIRCRAFT, F.trunc(S.DAY, "month").alias("month")).agg(
        F.count("*").alias("n_flights"),
        F.avg("flight_avg").alias("mean_flight_avg"),
        F.stddev_samp("flight_avg").alias("sd_flight_avg"),
        F.min("flight_avg").alias("min_flight_avg"),
        F.max("flight_avg").alias("max_flight_avg"),
    )
