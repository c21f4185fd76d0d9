"""The labelled aircraft-day feature matrix and the reports drawn from it.

``build_matrix`` is one lazy plan: per-flight aggregation of the sensor
lines, per-day sums of the utilization rows, an inner join of the two on
(aircraft_id, day) and a left join of the positive days from the
maintenance log.  All three join inputs come out of aggregations keyed on
the same columns, so the joins need no shuffle beyond the aggregations'
own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeromaint import schema as S
from aeromaint.operators import labels as L
from aeromaint.operators import maintenance as M
from aeromaint.operators import sensors as SN
from aeromaint.operators import utilization as U

MATRIX_COLUMNS = [S.AIRCRAFT, S.DAY, *S.FEATURES, S.LABEL]


def join_kpis_sensors(kpis: DataFrame, sensor_avg: DataFrame) -> DataFrame:
    """Aircraft-days with complete KPI sums and a sensor average."""
    return (
        U.complete_kpis(kpis)
        .select(S.AIRCRAFT, S.DAY, "FH", "FC", "DM")
        .join(sensor_avg.select(S.AIRCRAFT, S.DAY, "SensorAVG"), S.KEYS, "inner")
    )


def features(lines: DataFrame, util: DataFrame) -> DataFrame:
    """The unlabelled matrix straight from the raw sources."""
    flights = SN.flight_summary(lines)
    return join_kpis_sensors(U.daily_kpis(util), SN.daily_sensor_avg(flights))


def build_matrix(
    lines: DataFrame,
    util: DataFrame,
    log: DataFrame,
    horizon_days: int = S.HORIZON_DAYS,
) -> DataFrame:
    """The labelled matrix: keys, FH, FC, DM, SensorAVG and label."""
    events = M.unscheduled_events(log)
    labelled = L.label_keys(features(lines, util), events, horizon_days)
    return labelled.select(*MATRIX_COLUMNS)


def _always(labels: list[str], counts: DataFrame, value_col: str, name: str) -> DataFrame:
    """Unpivot a one-row aggregate of counts into one row per label."""
    pairs = ", ".join(f"'{lab}', `{lab}`" for lab in labels)
    return counts.selectExpr(f"stack({len(labels)}, {pairs}) as ({name}, {value_col})").select(
        name, F.col(value_col).cast("long")
    )


def class_counts(matrix: DataFrame) -> DataFrame:
    """Rows per label; both labels always appear, an empty one with 0."""
    counts = matrix.agg(
        *[F.count(F.when(F.col(S.LABEL) == lab, True)).alias(lab) for lab in S.LABELS]
    )
    return _always(S.LABELS, counts, "n", S.LABEL)


def coverage_gaps(kpis: DataFrame, sensor_avg: DataFrame) -> DataFrame:
    """Aircraft-days with only one of the two feature sources, or incomplete KPIs."""
    k = kpis.select(S.AIRCRAFT, S.DAY, "FH", "FC", "DM", F.lit(True).alias("has_kpis"))
    s = sensor_avg.select(S.AIRCRAFT, S.DAY, F.lit(True).alias("has_sensor"))
    both = k.join(s, S.KEYS, "full_outer")
    incomplete = F.col("FH").isNull() | F.col("FC").isNull() | F.col("DM").isNull()
    gap = (
        F.when(F.col("has_sensor").isNull(), F.lit("no_sensor_data"))
        .when(F.col("has_kpis").isNull(), F.lit("no_utilization"))
        .when(incomplete, F.lit("null_kpi"))
    )
    return both.select(S.AIRCRAFT, S.DAY, gap.alias("gap")).where(F.col("gap").isNotNull())


def label_balance_by_aircraft(matrix: DataFrame) -> DataFrame:
    return (
        matrix.groupBy(S.AIRCRAFT)
        .agg(
            F.count("*").alias("n_days"),
            F.count(F.when(F.col(S.LABEL) == S.MAINTENANCE, True)).alias("n_maintenance"),
        )
        .withColumn("share", F.col("n_maintenance") / F.col("n_days"))
    )


def label_balance_by_month(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy(F.trunc(S.DAY, "month").alias("month")).agg(
        F.count("*").alias("n_days"),
        F.count(F.when(F.col(S.LABEL) == S.MAINTENANCE, True)).alias("n_maintenance"),
        F.countDistinct(S.AIRCRAFT).alias("n_aircraft"),
    )


def feature_stats_by_label(matrix: DataFrame) -> DataFrame:
    return matrix.groupBy(S.LABEL).agg(
        F.count("*").alias("n"),
        F.avg("FH").alias("mean_fh"),
        F.avg("FC").alias("mean_fc"),
        F.avg("DM").alias("mean_dm"),
        F.avg("SensorAVG").alias("mean_sensor"),
        F.min("SensorAVG").alias("min_sensor"),
        F.max("SensorAVG").alias("max_sensor"),
        F.stddev_samp("SensorAVG").alias("sd_sensor"),
    )


def preview_matrix(matrix: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows in key order: a top-k, not a full sort."""
    return matrix.orderBy(*S.KEYS).limit(n)


def aircraft_activity(flights: DataFrame, kpis: DataFrame, matrix: DataFrame) -> DataFrame:
    """Per aircraft: flights recorded, KPI days and hours, matrix and positive days."""
    f = flights.groupBy(S.AIRCRAFT).agg(F.count("*").alias("n_flights"))
    k = kpis.groupBy(S.AIRCRAFT).agg(
        F.count("*").alias("kpi_days"), F.sum("FH").alias("total_fh")
    )
    m = matrix.groupBy(S.AIRCRAFT).agg(
        F.count("*").alias("matrix_days"),
        F.count(F.when(F.col(S.LABEL) == S.MAINTENANCE, True)).alias("maintenance_days"),
    )
    zero = F.lit(0).cast("long")
    return (
        f.join(k, S.AIRCRAFT, "full_outer")
        .join(m, S.AIRCRAFT, "left")
        .select(
            S.AIRCRAFT,
            F.coalesce("n_flights", zero).alias("n_flights"),
            F.coalesce("kpi_days", zero).alias("kpi_days"),
            "total_fh",
            F.coalesce("matrix_days", zero).alias("matrix_days"),
            F.coalesce("maintenance_days", zero).alias("maintenance_days"),
        )
    )


FEATURE_QUANTILES = [0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99]


def feature_quantiles(matrix: DataFrame, probabilities: list[float] | None = None) -> DataFrame:
    """Approximate quantiles of every feature in one pass of mergeable sketches."""
    ps = list(FEATURE_QUANTILES if probabilities is None else probabilities)
    aggs = []
    for feat in S.FEATURES:
        aggs.append(F.count(feat).alias(f"n_{feat}"))
        aggs.append(
            F.percentile_approx(F.col(feat).cast("double"), ps, SN.QUANTILE_ACCURACY).alias(f"q_{feat}")
        )
    one_row = matrix.agg(*aggs)
    rows = ", ".join(f"'{feat}', n_{feat}, q_{feat}" for feat in S.FEATURES)
    per_feature = one_row.selectExpr(f"stack({len(S.FEATURES)}, {rows}) as (feature, n, q)")
    p_array = F.array(*[F.lit(p) for p in ps])
    return per_feature.select(
        "feature",
        F.col("n").cast("long").alias("n"),
        F.explode(F.arrays_zip(p_array.alias("p"), F.col("q").alias("value"))).alias("pq"),
    ).select("feature", F.col("pq.p").alias("p"), "n", F.col("pq.value").cast("double").alias("value"))
