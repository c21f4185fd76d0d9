"""Names and defaults shared by every job.

The literal values below are the domain definitions the feature matrix and
its label rest on.
"""

from __future__ import annotations

# Key of the feature matrix.
AIRCRAFT = "aircraft_id"
DAY = "day"
KEYS = [AIRCRAFT, DAY]

# Model features, in the order the model sees them.
FEATURES = ["FH", "FC", "DM", "SensorAVG"]
LABEL = "label"

# Label values.
MAINTENANCE = "Maintenance"
NON_MAINTENANCE = "NonMaintenance"
LABELS = [MAINTENANCE, NON_MAINTENANCE]

# The target: maintenance of this subsystem, of these unscheduled kinds,
# starting within this many days after the aircraft-day (inclusive).
TARGET_SUBSYSTEM = "3453"
UNSCHEDULED_KINDS = ["AircraftOnGround", "Delay", "Safety"]
HORIZON_DAYS = 7

# Names of the sensor file fields the features read.
DATE_FIELD = "date"
VALUE_FIELD = "value"
SENSOR_SEPARATOR = ";"

# Request statuses, in the order the checks are made.
STATUS_BAD_DATE = "bad_date"
STATUS_NO_UTILIZATION = "no_utilization"
STATUS_NO_SENSOR = "no_sensor_data"
STATUS_OK = "ok"
STATUSES = [STATUS_OK, STATUS_BAD_DATE, STATUS_NO_UTILIZATION, STATUS_NO_SENSOR]

# Default training / validation split.
TRAIN_WEIGHT = 0.7
DEFAULT_SEED = 42

# Source table names.
SENSOR_LINES = "sensor_lines"
UTILIZATION = "aircraftutilization"
MAINTENANCE_LOG = "maintenanceevents"
REQUESTS = "scoring_requests"
