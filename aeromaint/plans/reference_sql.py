"""Reference SQL, in DuckDB's dialect, for the jobs whose result SQL can state.

The statements read views named after the source tables (sensor_lines,
aircraftutilization, maintenanceevents, scoring_requests).  They are written
from the definitions of the results, not from the Spark plans, and serve as
an independent check of those plans in the tests.

Shared building blocks are common table expressions; each public constant is
a complete statement.
"""

from __future__ import annotations

# Lines bound to their file's header, copies collapsed.
_BOUND_LINES = r"""
lines AS (
    SELECT DISTINCT file_name, line_no, line, landed_at FROM sensor_lines
),
headers AS (
    SELECT file_name, line AS header, string_split(line, ';') AS hdr
    FROM lines WHERE line_no = 0
),
bound AS (
    SELECT l.file_name, l.line_no, l.line, l.landed_at, h.header,
           CASE WHEN coalesce(list_position(h.hdr, 'date'), 0) > 0
                THEN string_split(l.line, ';')[list_position(h.hdr, 'date')] END AS date_text,
           CASE WHEN coalesce(list_position(h.hdr, 'value'), 0) > 0
                THEN string_split(l.line, ';')[list_position(h.hdr, 'value')] END AS value_text
    FROM lines l LEFT JOIN headers h USING (file_name)
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match(regexp_replace(value_text, '^\s+|\s+$', '', 'g'),
                                       '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
                THEN CAST(regexp_replace(value_text, '^\s+|\s+$', '', 'g') AS DOUBLE) END AS value,
           CASE WHEN regexp_full_match(substr(date_text, 1, 19),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(date_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS reading_time
    FROM bound
)"""

# One row per flight (file).
_FLIGHTS = _BOUND_LINES + r""",
first_lines AS (
    SELECT file_name, min(line_no) AS first_no
    FROM parsed WHERE line_no >= 1 AND line <> '' GROUP BY file_name
),
first_dates AS (
    SELECT p.file_name, p.date_text AS first_date_text
    FROM parsed p JOIN first_lines f ON p.file_name = f.file_name AND p.line_no = f.first_no
),
per_file AS (
    SELECT file_name,
           count(value) FILTER (WHERE line_no >= 1) AS n_values,
           sum(value) FILTER (WHERE line_no >= 1) AS sum_values,
           min(reading_time) FILTER (WHERE line_no >= 1) AS earliest_reading,
           max(reading_time) FILTER (WHERE line_no >= 1) AS last_reading,
           min(landed_at) AS landed_at
    FROM parsed GROUP BY file_name
),
flights AS (
    SELECT pf.file_name,
           substr(pf.file_name, 21, 6) AS aircraft_id,
           CASE WHEN regexp_matches(pf.file_name, '^[0-9]{6}')
                THEN CAST(try_strptime(substr(pf.file_name, 1, 6), '%d%m%y') AS DATE) END AS name_day,
           CASE WHEN regexp_full_match(substr(fd.first_date_text, 1, 19),
                                       '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN CAST(try_strptime(substr(fd.first_date_text, 1, 19), '%Y-%m-%d %H:%M:%S') AS DATE)
           END AS first_day,
           pf.n_values, pf.sum_values,
           pf.sum_values / nullif(pf.n_values, 0) AS flight_avg,
           pf.earliest_reading, pf.last_reading, pf.landed_at
    FROM per_file pf LEFT JOIN first_dates fd USING (file_name)
)"""

_SENSOR_DAYS = _FLIGHTS + r""",
sensor_days AS (
    SELECT aircraft_id, first_day AS day, avg(flight_avg) AS SensorAVG, count(*) AS n_flights
    FROM flights WHERE first_day IS NOT NULL AND flight_avg IS NOT NULL
    GROUP BY aircraft_id, first_day
)"""

_KPIS = r"""
kpis AS (
    SELECT aircraftid AS aircraft_id, timeid AS day,
           sum(CAST(flighthours AS DOUBLE)) AS FH,
           CAST(sum(CAST(trunc(flightcycles) AS BIGINT)) AS BIGINT) AS FC,
           CAST(sum(CAST(trunc(delayedminutes) AS BIGINT)) AS BIGINT) AS DM,
           count(*) AS n_rows
    FROM aircraftutilization GROUP BY aircraftid, timeid
)"""

_EVENTS = r"""
events AS (
    SELECT maintenanceid, aircraftregistration AS aircraft_id, starttime,
           CAST(starttime AS DATE) AS event_day, kind
    FROM maintenanceevents
    WHERE subsystem = '3453' AND kind IN ('AircraftOnGround', 'Delay', 'Safety')
)"""

_MATRIX = _SENSOR_DAYS + "," + _KPIS + "," + _EVENTS + r""",
joined AS (
    SELECT k.aircraft_id, k.day, k.FH, k.FC, k.DM, s.SensorAVG
    FROM kpis k JOIN sensor_days s ON k.aircraft_id = s.aircraft_id AND k.day = s.day
    WHERE k.FH IS NOT NULL AND k.FC IS NOT NULL AND k.DM IS NOT NULL
),
matrix AS (
    SELECT j.*,
           CASE WHEN EXISTS (SELECT 1 FROM events e
                             WHERE e.aircraft_id = j.aircraft_id
                               AND e.event_day - j.day BETWEEN 0 AND 7)
                THEN 'Maintenance' ELSE 'NonMaintenance' END AS label
    FROM joined j
)"""

_REQUEST_DAYS = r"""
req AS (
    SELECT requestid, aircraft, date, requested_at,
           CASE WHEN regexp_full_match(date, '[0-9]{1,2}-[0-9]{1,2}-[0-9]{2}') THEN
               try_cast(printf('%04d-%02d-%02d',
                   CASE WHEN CAST(split_part(date, '-', 3) AS INT) >= 69
                        THEN 1900 ELSE 2000 END + CAST(split_part(date, '-', 3) AS INT),
                   CAST(split_part(date, '-', 2) AS INT),
                   CAST(split_part(date, '-', 1) AS INT)) AS DATE)
           END AS day
    FROM scoring_requests
)"""

_REQUEST_FEATURES = _FLIGHTS + "," + _KPIS + "," + _REQUEST_DAYS + r""",
name_days AS (
    SELECT aircraft_id, name_day AS day, avg(flight_avg) AS SensorAVG
    FROM flights WHERE name_day IS NOT NULL AND flight_avg IS NOT NULL
    GROUP BY aircraft_id, name_day
),
features AS (
    SELECT r.requestid, r.aircraft, r.date, r.day, k.FH, k.FC, k.DM, n.SensorAVG
    FROM req r
    LEFT JOIN kpis k ON k.aircraft_id = r.aircraft AND k.day = r.day
    LEFT JOIN name_days n ON n.aircraft_id = r.aircraft AND n.day = r.day
),
status AS (
    SELECT *, CASE WHEN day IS NULL THEN 'bad_date'
                   WHEN FH IS NULL OR FC IS NULL OR DM IS NULL THEN 'no_utilization'
                   WHEN SensorAVG IS NULL THEN 'no_sensor_data'
                   ELSE 'ok' END AS status
    FROM features
)"""


DEDUPED_SENSOR_LINES = "SELECT DISTINCT file_name, line_no, line, landed_at FROM sensor_lines"

FLIGHT_SUMMARY = "WITH " + _FLIGHTS + """
SELECT file_name, aircraft_id, name_day, first_day, n_values, flight_avg FROM flights"""

SENSOR_READINGS = "WITH " + _BOUND_LINES + """
SELECT file_name, line_no, substr(file_name, 21, 6) AS aircraft_id, date_text, reading_time, value
FROM parsed WHERE line_no >= 1 AND line <> ''"""

DAILY_SENSOR_AVG = "WITH " + _SENSOR_DAYS + " SELECT * FROM sensor_days"

DAILY_KPIS = "WITH " + _KPIS + " SELECT * FROM kpis"

COERCED_UTILIZATION = """
SELECT aircraftid AS aircraft_id, timeid AS day, CAST(flighthours AS DOUBLE) AS fh,
       CAST(trunc(flightcycles) AS BIGINT) AS fc, CAST(trunc(delayedminutes) AS BIGINT) AS dm
FROM aircraftutilization"""

KPI_SENSOR_JOIN = "WITH " + _MATRIX + " SELECT aircraft_id, day, FH, FC, DM, SensorAVG FROM joined"

LABELLED_MATRIX = "WITH " + _MATRIX + """
SELECT aircraft_id, day, FH, FC, DM, SensorAVG, label FROM matrix"""

UNSCHEDULED_EVENTS = "WITH " + _EVENTS + " SELECT * FROM events"

DEDUPED_MAINTENANCE_EVENTS = "SELECT DISTINCT * FROM maintenanceevents"

HORIZON_LABELS = "WITH " + _MATRIX + """
SELECT j.aircraft_id, j.day,
       CASE WHEN count(DISTINCT e.maintenanceid) > 0 THEN 'Maintenance' ELSE 'NonMaintenance' END AS label,
       count(DISTINCT e.maintenanceid) AS n_events
FROM joined j LEFT JOIN events e
  ON e.aircraft_id = j.aircraft_id AND e.event_day - j.day BETWEEN 0 AND 7
GROUP BY j.aircraft_id, j.day"""

NEXT_EVENT_DAYS = "WITH " + _MATRIX + """
SELECT j.aircraft_id, j.day,
       min(e.event_day) AS next_event_day,
       CAST(min(e.event_day) - j.day AS INTEGER) AS days_to_next
FROM joined j LEFT JOIN events e ON e.aircraft_id = j.aircraft_id AND e.event_day >= j.day
GROUP BY j.aircraft_id, j.day"""

POSITIVES_BY_HORIZON = "WITH " + _MATRIX + """,
horizons AS (SELECT CAST(range AS INTEGER) AS horizon_days FROM range(0, 15)),
nxt AS (
    SELECT j.aircraft_id, j.day, min(e.event_day) - j.day AS d
    FROM joined j LEFT JOIN events e ON e.aircraft_id = j.aircraft_id AND e.event_day >= j.day
    GROUP BY j.aircraft_id, j.day
)
SELECT h.horizon_days,
       (SELECT count(*) FROM joined) AS n_days,
       (SELECT count(*) FROM nxt WHERE d BETWEEN 0 AND h.horizon_days) AS n_maintenance,
       (SELECT count(*) FROM nxt WHERE d BETWEEN 0 AND h.horizon_days)
           / nullif((SELECT count(*) FROM joined), 0) AS share
FROM horizons h"""

MAINTENANCE_PAIRS = "WITH " + _MATRIX + """
SELECT j.aircraft_id, j.day, e.maintenanceid, e.event_day,
       CAST(e.event_day - j.day AS INTEGER) AS days_ahead,
       CASE WHEN e.event_day - j.day BETWEEN 0 AND 7 THEN 1 ELSE 0 END AS flag
FROM joined j LEFT JOIN events e ON e.aircraft_id = j.aircraft_id"""

LABEL_COUNTS = "WITH " + _MATRIX + """
SELECT l.label, (SELECT count(*) FROM matrix m WHERE m.label = l.label) AS n
FROM (VALUES ('Maintenance'), ('NonMaintenance')) l(label)"""

LABEL_BALANCE_BY_AIRCRAFT = "WITH " + _MATRIX + """
SELECT aircraft_id, count(*) AS n_days,
       count(*) FILTER (WHERE label = 'Maintenance') AS n_maintenance,
       count(*) FILTER (WHERE label = 'Maintenance') / count(*) AS share
FROM matrix GROUP BY aircraft_id"""

LABEL_BALANCE_BY_MONTH = "WITH " + _MATRIX + """
SELECT CAST(date_trunc('month', day) AS DATE) AS month, count(*) AS n_days,
       count(*) FILTER (WHERE label = 'Maintenance') AS n_maintenance,
       count(DISTINCT aircraft_id) AS n_aircraft
FROM matrix GROUP BY 1"""

FEATURE_STATS_BY_LABEL = "WITH " + _MATRIX + """
SELECT label, count(*) AS n, avg(FH) AS mean_fh, avg(FC) AS mean_fc, avg(DM) AS mean_dm,
       avg(SensorAVG) AS mean_sensor, min(SensorAVG) AS min_sensor, max(SensorAVG) AS max_sensor,
       stddev_samp(SensorAVG) AS sd_sensor
FROM matrix GROUP BY label"""

INCOMPLETE_HORIZON_ROWS = "WITH " + _MATRIX + """,
log_end AS (SELECT max(CAST(starttime AS DATE)) AS log_end FROM maintenanceevents)
SELECT m.aircraft_id, m.day, l.log_end, m.label
FROM matrix m, log_end l WHERE m.day + 7 > l.log_end"""

COVERAGE_GAPS = "WITH " + _SENSOR_DAYS + "," + _KPIS + """
SELECT coalesce(k.aircraft_id, s.aircraft_id) AS aircraft_id, coalesce(k.day, s.day) AS day,
       CASE WHEN s.aircraft_id IS NULL THEN 'no_sensor_data'
            WHEN k.aircraft_id IS NULL THEN 'no_utilization'
            ELSE 'null_kpi' END AS gap
FROM kpis k FULL OUTER JOIN sensor_days s ON k.aircraft_id = s.aircraft_id AND k.day = s.day
WHERE s.aircraft_id IS NULL OR k.aircraft_id IS NULL
   OR k.FH IS NULL OR k.FC IS NULL OR k.DM IS NULL"""

UTILIZATION_KEY_REPEATS = """
SELECT aircraftid, timeid, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM aircraftutilization u2
                              WHERE u2.aircraftid = u.aircraftid AND u2.timeid = u.timeid)) AS n_distinct,
       count(*) FILTER (WHERE flighthours < 0) AS n_negative
FROM aircraftutilization u GROUP BY aircraftid, timeid HAVING count(*) > 1"""

POOLED_VS_FLIGHT_MEAN = "WITH " + _FLIGHTS + """
SELECT aircraft_id, first_day AS day, avg(flight_avg) AS SensorAVG,
       sum(sum_values) / sum(n_values) AS pooled_avg,
       abs(avg(flight_avg) - sum(sum_values) / sum(n_values)) > 1e-6 AS differs
FROM flights WHERE first_day IS NOT NULL AND flight_avg IS NOT NULL
GROUP BY aircraft_id, first_day"""

AIRCRAFT_ACTIVITY = "WITH " + _MATRIX + """,
f AS (SELECT aircraft_id, count(*) AS n_flights FROM flights GROUP BY 1),
k AS (SELECT aircraft_id, count(*) AS kpi_days, sum(FH) AS total_fh FROM kpis GROUP BY 1),
m AS (SELECT aircraft_id, count(*) AS matrix_days,
             count(*) FILTER (WHERE label = 'Maintenance') AS maintenance_days FROM matrix GROUP BY 1),
ids AS (SELECT aircraft_id FROM f UNION SELECT aircraft_id FROM k)
SELECT ids.aircraft_id, coalesce(f.n_flights, 0) AS n_flights, coalesce(k.kpi_days, 0) AS kpi_days,
       k.total_fh, coalesce(m.matrix_days, 0) AS matrix_days,
       coalesce(m.maintenance_days, 0) AS maintenance_days
FROM ids LEFT JOIN f USING (aircraft_id) LEFT JOIN k USING (aircraft_id) LEFT JOIN m USING (aircraft_id)"""

FLIGHTS_PER_AIRCRAFT = """
SELECT substr(file_name, 21, 6) AS aircraft_id, count(DISTINCT file_name) AS est_flights
FROM sensor_lines GROUP BY 1"""

EVENTS_BY_SUBSYSTEM_KIND = """
SELECT subsystem, kind, count(*) AS n_events, count(DISTINCT aircraftregistration) AS n_aircraft,
       coalesce(subsystem = '3453' AND kind IN ('AircraftOnGround', 'Delay', 'Safety'), false) AS qualifying
FROM maintenanceevents GROUP BY subsystem, kind"""

REGISTRATION_MISMATCHES = "WITH " + _FLIGHTS + """,
known AS (SELECT aircraftid AS a FROM aircraftutilization UNION SELECT aircraft_id FROM flights),
regs AS (
    SELECT aircraftregistration, count(*) AS n_events,
           count(*) FILTER (WHERE subsystem = '3453'
                              AND kind IN ('AircraftOnGround', 'Delay', 'Safety')) AS n_qualifying
    FROM maintenanceevents GROUP BY 1
)
SELECT r.aircraftregistration, r.n_events, r.n_qualifying, k.a AS cleaned_match
FROM regs r
LEFT JOIN known k ON k.a = upper(regexp_replace(r.aircraftregistration, '^\\s+|\\s+$', '', 'g'))
WHERE r.aircraftregistration NOT IN (SELECT a FROM known WHERE a IS NOT NULL)"""

QUARANTINED_LINES = "WITH " + _BOUND_LINES + r"""
SELECT file_name, line_no, line,
       CASE WHEN line = '' THEN 'empty_line'
            WHEN value_text IS NULL THEN 'no_value_field'
            WHEN regexp_replace(value_text, '^\s+|\s+$', '', 'g') = '' THEN 'empty_value'
            ELSE 'bad_value' END AS reason
FROM parsed WHERE line_no >= 1 AND value IS NULL"""

SENSOR_FILE_CATALOG = """
WITH per_line AS (
    SELECT file_name, line_no, count(*) AS copies,
           max(CASE WHEN line_no = 0 THEN line END) AS header, min(landed_at) AS landed_at
    FROM sensor_lines GROUP BY file_name, line_no
)
SELECT file_name, max(header) AS header,
       coalesce(list_contains(string_split(max(header), ';'), 'date')
                AND list_contains(string_split(max(header), ';'), 'value'), false) AS has_date_value,
       count(*) FILTER (WHERE line_no >= 1) AS n_lines,
       CAST(sum(copies - 1) AS BIGINT) AS n_repeated,
       (length(file_name) = 30 AND file_name LIKE '%.csv'
        AND regexp_matches(file_name, '^[0-9]{6}')
        AND try_strptime(substr(file_name, 1, 6), '%d%m%y') IS NOT NULL) AS name_ok,
       min(landed_at) AS landed_at
FROM per_line GROUP BY file_name"""

FLIGHT_DAY_MISMATCHES = "WITH " + _FLIGHTS + """
SELECT file_name, aircraft_id, name_day, first_day, CAST(earliest_reading AS DATE) AS earliest_day
FROM flights
WHERE name_day IS NOT NULL AND first_day IS NOT NULL AND earliest_reading IS NOT NULL
  AND NOT (name_day = first_day AND first_day = CAST(earliest_reading AS DATE))"""

SENSOR_LANDING_LAG = "WITH " + _FLIGHTS + """
SELECT file_name, aircraft_id, last_reading, landed_at,
       CAST(trunc(epoch_us(landed_at - last_reading) / 1000000) AS BIGINT) AS lag_seconds
FROM flights"""

REQUEST_DATES = "WITH " + _REQUEST_DAYS + """
SELECT date, day, count(*) AS n_requests FROM req GROUP BY date, day"""

REQUEST_STATUS = "WITH " + _REQUEST_FEATURES + """
SELECT requestid, aircraft, date, day, status FROM status"""

REQUEST_FEATURES = "WITH " + _REQUEST_FEATURES + """
SELECT requestid, aircraft, day, FH, FC, DM, SensorAVG FROM features"""

REQUEST_OUTCOME_COUNTS = "WITH " + _REQUEST_FEATURES + """
SELECT s.status, (SELECT count(*) FROM status t WHERE t.status = s.status) AS n
FROM (VALUES ('ok'), ('bad_date'), ('no_utilization'), ('no_sensor_data')) s(status)"""

REQUESTED_UTILIZATION_ROWS = "WITH " + _REQUEST_DAYS + """
SELECT u.aircraftid, u.timeid, u.flighthours, u.flightcycles, u.delayedminutes
FROM aircraftutilization u
WHERE EXISTS (SELECT 1 FROM req r WHERE r.aircraft = u.aircraftid AND r.day = u.timeid)"""

REQUESTED_FLIGHTS = "WITH " + _FLIGHTS + "," + _REQUEST_DAYS + """
SELECT file_name, aircraft_id, name_day, first_day, n_values, flight_avg FROM flights f
WHERE EXISTS (SELECT 1 FROM req r WHERE r.aircraft = f.aircraft_id AND r.day = f.name_day)"""

LABEL_INDEX = "WITH " + _MATRIX + """
SELECT label, count(*) AS n,
       CAST(row_number() OVER (ORDER BY count(*) DESC, label) - 1 AS DOUBLE) AS label_index
FROM matrix GROUP BY label"""

MAJORITY_BASELINE = "WITH " + _MATRIX + """,
counts AS (SELECT label, count(*) AS n FROM matrix GROUP BY label),
top AS (SELECT label, n FROM counts ORDER BY n DESC, label LIMIT 1),
total AS (SELECT sum(n) AS n FROM counts)
SELECT top.label AS majority_label, CAST(total.n AS BIGINT) AS n_rows,
       top.n / total.n AS accuracy, top.n / total.n AS weighted_recall,
       (top.n / total.n) * (top.n / total.n) AS weighted_precision
FROM top, total"""

EXPORTED_MATRIX = "WITH " + _MATRIX + " SELECT FH, FC, DM, SensorAVG, label FROM matrix"

TYPED_EXPORT = "WITH " + _MATRIX + """
SELECT FH, CAST(FC AS INTEGER) AS FC, CAST(DM AS INTEGER) AS DM, SensorAVG, label FROM matrix"""

SOURCE_COUNTS = """
SELECT 'aircraftutilization' AS source, count(*) AS n_rows,
       (SELECT count(*) FROM (SELECT DISTINCT aircraftid, timeid FROM aircraftutilization)) AS n_keys
FROM aircraftutilization
UNION ALL
SELECT 'maintenanceevents', count(*), count(DISTINCT maintenanceid) FROM maintenanceevents"""

SENSOR_DRIFT_BY_MONTH = "WITH " + _FLIGHTS + """
SELECT aircraft_id, CAST(date_trunc('month', first_day) AS DATE) AS month, count(*) AS n_flights,
       avg(flight_avg) AS mean_flight_avg, stddev_samp(flight_avg) AS sd_flight_avg,
       min(flight_avg) AS min_flight_avg, max(flight_avg) AS max_flight_avg
FROM flights WHERE first_day IS NOT NULL AND flight_avg IS NOT NULL
GROUP BY 1, 2"""

REQUEST_DATA_FRESHNESS = "WITH " + _FLIGHTS + "," + _REQUEST_DAYS + """,
used AS (
    SELECT aircraft_id, name_day AS day, count(*) AS n_files, max(landed_at) AS newest_landing
    FROM flights WHERE name_day IS NOT NULL AND flight_avg IS NOT NULL GROUP BY 1, 2
)
SELECT r.requestid, r.aircraft, r.day, r.requested_at, coalesce(u.n_files, 0) AS n_files,
       u.newest_landing,
       CAST(trunc(epoch_us(r.requested_at - u.newest_landing) / 1000000) AS BIGINT) AS margin_seconds
FROM req r LEFT JOIN used u ON u.aircraft_id = r.aircraft AND u.day = r.day"""

FLIGHT_ANOMALIES = "WITH " + _FLIGHTS + """,
dated AS (SELECT * FROM flights WHERE first_day IS NOT NULL AND flight_avg IS NOT NULL),
earlier AS (
    SELECT f.file_name, count(b.file_name) AS n_before, avg(b.flight_avg) AS mean_before,
           CASE WHEN stddev_samp(b.flight_avg) < 1e-6 THEN 0 ELSE stddev_samp(b.flight_avg) END AS sd_before
    FROM dated f LEFT JOIN dated b
      ON b.aircraft_id = f.aircraft_id AND f.first_day - b.first_day BETWEEN 1 AND 30
    GROUP BY f.file_name
)
SELECT f.file_name, f.aircraft_id, f.first_day, f.flight_avg, n_before, mean_before, sd_before,
       CASE WHEN sd_before > 0 THEN (f.flight_avg - mean_before) / sd_before END AS deviation
FROM dated f JOIN earlier USING (file_name)"""

HISTORY_FEATURES = "WITH " + _MATRIX + """,
used AS (
    SELECT j.aircraft_id, j.day,
           sum(k.FH) FILTER (j.day - k.day < 7) AS fh_7, sum(k.FH) AS fh_30,
           CAST(sum(k.FC) FILTER (j.day - k.day < 7) AS BIGINT) AS fc_7, CAST(sum(k.FC) AS BIGINT) AS fc_30,
           CAST(sum(k.DM) FILTER (j.day - k.day < 7) AS BIGINT) AS dm_7, CAST(sum(k.DM) AS BIGINT) AS dm_30
    FROM joined j JOIN kpis k ON k.aircraft_id = j.aircraft_id AND j.day - k.day BETWEEN 0 AND 29
    GROUP BY j.aircraft_id, j.day
),
sensed AS (
    SELECT j.aircraft_id, j.day,
           avg(s.SensorAVG) FILTER (j.day - s.day < 7) AS sensor_7, avg(s.SensorAVG) AS sensor_30
    FROM joined j JOIN sensor_days s ON s.aircraft_id = j.aircraft_id AND j.day - s.day BETWEEN 0 AND 29
    GROUP BY j.aircraft_id, j.day
),
since AS (
    SELECT j.aircraft_id, j.day, CAST(j.day - max(e.event_day) AS INTEGER) AS days_since_event
    FROM joined j LEFT JOIN events e ON e.aircraft_id = j.aircraft_id AND e.event_day < j.day
    GROUP BY j.aircraft_id, j.day
)
SELECT aircraft_id, day, fh_7, fh_30, fc_7, fc_30, dm_7, dm_30, sensor_7, sensor_30, days_since_event
FROM used JOIN sensed USING (aircraft_id, day) JOIN since USING (aircraft_id, day)"""

MONTHLY_RELIABILITY = "WITH " + _EVENTS + """,
used AS (
    SELECT aircraftid AS aircraft_id, CAST(date_trunc('month', timeid) AS DATE) AS month,
           CAST(sum(flighthours) AS DOUBLE) AS fh, CAST(sum(trunc(flightcycles)) AS BIGINT) AS fc,
           CAST(sum(delays) AS BIGINT) AS delays, CAST(sum(cancellations) AS BIGINT) AS cancellations
    FROM aircraftutilization GROUP BY ALL
),
worked AS (
    SELECT aircraft_id, CAST(date_trunc('month', event_day) AS DATE) AS month,
           count(DISTINCT maintenanceid) AS n
    FROM events GROUP BY ALL
)
SELECT aircraft_id, month, fh, fc, delays, cancellations, coalesce(n, 0) AS n_events,
       CASE WHEN fh > 0 THEN 1000 * coalesce(n, 0) / fh END AS events_per_1000_fh,
       CASE WHEN fc > 0 THEN 100 * delays / fc END AS delays_per_100_fc
FROM used FULL JOIN worked USING (aircraft_id, month)"""

EVENT_LEADUP = "WITH " + _MATRIX + """,
usual AS (SELECT aircraft_id, avg(SensorAVG) AS usual FROM matrix GROUP BY aircraft_id),
pairs AS (
    SELECT e.event_day - m.day AS days_before, m.*, u.usual
    FROM (SELECT DISTINCT maintenanceid, aircraft_id, event_day FROM events) e
    JOIN matrix m ON m.aircraft_id = e.aircraft_id AND e.event_day - m.day BETWEEN 0 AND 30
    JOIN usual u ON u.aircraft_id = m.aircraft_id
)
SELECT CAST(r.range AS INTEGER) AS days_before, count(p.day) AS n_pairs, avg(SensorAVG) AS mean_sensor,
       avg(usual) AS usual_sensor, avg(FH) AS mean_fh, avg(FC) AS mean_fc, avg(DM) AS mean_dm
FROM range(0, 31) r LEFT JOIN pairs p ON p.days_before = r.range GROUP BY r.range"""

EVENT_FREE_SURVIVAL = "WITH " + _MATRIX + """,
next AS (
    SELECT j.aircraft_id, j.day, min(e.event_day) AS next_day
    FROM joined j LEFT JOIN events e ON e.aircraft_id = j.aircraft_id AND e.event_day >= j.day
    GROUP BY j.aircraft_id, j.day
),
followed AS (
    SELECT coalesce(next_day, log_end) - day AS t, next_day IS NOT NULL AS met
    FROM next, (SELECT CAST(max(starttime) AS DATE) AS log_end FROM maintenanceevents)
    WHERE coalesce(next_day, log_end) >= day
),
counts AS (
    SELECT t, (SELECT count(*) FROM followed f WHERE f.t >= e.t) AS n_at_risk, count(*) AS n_events
    FROM followed e WHERE met GROUP BY t
)
SELECT CAST(t AS INTEGER) AS t, n_at_risk, n_events,
       (SELECT product(1 - p.n_events / p.n_at_risk) FROM counts p WHERE p.t <= c.t) AS survival
FROM counts c"""

REVERSAL_COUNTS = """
WITH marked AS (
    SELECT *, coalesce(least(flighthours, flightcycles, delayedminutes) < 0, false)
              AND coalesce(greatest(flighthours, flightcycles, delayedminutes) <= 0, true) AS reversal
    FROM aircraftutilization
),
counts AS (
    SELECT aircraftid, timeid, if(reversal, -flighthours, flighthours) AS flighthours,
           if(reversal, -flightcycles, flightcycles) AS flightcycles,
           if(reversal, -delayedminutes, delayedminutes) AS delayedminutes,
           count(*) FILTER (NOT reversal) AS n_loads, count(*) FILTER (reversal) AS n_reversals
    FROM marked GROUP BY ALL
)
SELECT *, least(n_loads, n_reversals) AS n_cancelled, greatest(n_loads - n_reversals, 0) AS n_standing,
       greatest(n_reversals - n_loads, 0) AS n_unmatched
FROM counts"""

SENSOR_LAKE_COUNTS = "WITH " + _FLIGHTS + """,
copies AS (
    SELECT file_name, count(*) - count(DISTINCT line_no) AS n_copies FROM sensor_lines GROUP BY file_name
),
counts AS (
    SELECT file_name, count(*) AS n_lines, count(value) AS n_readings FROM parsed WHERE line_no >= 1 GROUP BY file_name
)
SELECT name_day AS day, count(*) AS n_files, CAST(coalesce(sum(n_lines), 0) AS BIGINT) AS n_lines,
       CAST(coalesce(sum(n_readings), 0) AS BIGINT) AS n_readings,
       CAST(coalesce(sum(n_lines - n_readings), 0) AS BIGINT) AS n_rejected, CAST(sum(n_copies) AS BIGINT) AS n_copies
FROM flights LEFT JOIN counts USING (file_name) JOIN copies USING (file_name) GROUP BY name_day"""
