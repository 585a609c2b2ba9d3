"""Jobs over the reading archives (``sensor_readings``), alone or located by the registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fencepost.functions.geometry import LIVE_FENCE, inside_fence
from fencepost.functions.text import decimal_or_null
from fencepost.functions.times import utc_day, utc_hour
from fencepost.operators.automaton import Stage, staged
from fencepost.operators.registry import locate_readings
from fencepost.operators.spatial import events_in_fences
from fencepost.session import stored, work_path
from fencepost.sources.tables import READING_COLUMNS, geofences, sensor_nodes, sensor_readings

# Relative standard deviation of the distinct-count sketch, and the accuracy
# of the quantile sketch (rank error about 1 / accuracy of the group size).
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000
QUANTILES = [0.5, 0.9, 0.99]
# Squares per degree when nodes are compared with others in their area.
AREAS_PER_DEGREE = 20
# Fine dust: an alarm needs so many readings above the first value, and one below the second clears it.
DUST_HIGH, DUST_LOW, DUST_READINGS = 100.0, 50.0, 3


def numeric_value(col="value_hrf"):
    """The converted reading as a double, or null unless the text is a finite decimal number."""
    return decimal_or_null(col)


def readings_located(spark: SparkSession, tables: str) -> DataFrame:
    """Each stored reading row with the position of its node's registration in force."""
    return locate_readings(sensor_readings(spark, tables), sensor_nodes(spark, tables))


def _distinct_located(spark: SparkSession, tables: str) -> DataFrame:
    # Rows identical in every column count once.  Identical rows get identical
    # positions, so copies are dropped after locating, and the hot-node count
    # reads the raw scan instead of a second run of the dedupe shuffle.
    return locate_readings(sensor_readings(spark, tables), sensor_nodes(spark, tables)).distinct()


def readings_in_fence(spark: SparkSession, tables: str) -> DataFrame:
    """Stored readings taken by nodes positioned inside the 20 km fence at reading time."""
    return readings_located(spark, tables).where(inside_fence(LIVE_FENCE))


def fence_parameter_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Per fence and measured parameter: count, mean, min and max of numeric readings inside it."""
    located = _distinct_located(spark, tables).withColumn("v", numeric_value()).where(F.col("v").isNotNull())
    hits = events_in_fences(located.select("subsystem", "sensor", "parameter", "v", "lat", "lon"), geofences(spark, tables))
    return hits.groupBy("fence_id", "subsystem", "sensor", "parameter").agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("v").alias("mean_value"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def fence_reading_coverage_daily(spark: SparkSession, tables: str) -> DataFrame:
    """Per fence and UTC day: located readings inside it and distinct nodes that sent them."""
    located = _distinct_located(spark, tables).select("node_id", "reading_ts", "lat", "lon")
    hits = events_in_fences(located, geofences(spark, tables))
    return hits.groupBy("fence_id", utc_day("reading_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"), F.countDistinct("node_id").alias("nodes")
    )


def hourly_parameter_means_per_node(spark: SparkSession, tables: str) -> DataFrame:
    """Per node, parameter and UTC hour of measurement: count and mean of numeric readings."""
    r = sensor_readings(spark, tables).dropDuplicates(READING_COLUMNS)
    r = r.withColumn("v", numeric_value()).where(F.col("v").isNotNull())
    return r.groupBy(
        "node_id", "subsystem", "sensor", "parameter", utc_hour("reading_ts").alias("hour")
    ).agg(F.count(F.lit(1)).alias("readings"), F.avg("v").alias("mean_value"))


def late_readings_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Per archive file: stored rows, rows measured before the file's date, and the largest lag in days."""
    r = sensor_readings(spark, tables).select("source_file", "reading_ts")
    file_day = F.to_date(F.regexp_extract("source_file", r"(^|/)([0-9]{4}-[0-9]{2}-[0-9]{2})/", 2))
    lag = F.datediff(file_day, utc_day("reading_ts"))
    return r.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > 0, 1)).alias("late_rows"),
        F.greatest(F.coalesce(F.max(lag), F.lit(0)), F.lit(0)).cast("int").alias("max_days_late"),
    )


def approx_distinct_nodes_per_hour(spark: SparkSession, tables: str, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct reporting nodes per UTC hour (HyperLogLog++ sketch per hour)."""
    r = sensor_readings(spark, tables).select("node_id", "reading_ts")
    return r.groupBy(utc_hour("reading_ts").alias("hour")).agg(
        F.approx_count_distinct("node_id", rsd).cast("bigint").alias("nodes_estimate")
    )


def approx_parameter_quantiles(spark: SparkSession, tables: str, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per measured parameter: exact count and estimated median, 90th and 99th percentiles.

    The estimates are values that occur in the data (a mergeable quantile
    sketch computed partially in every task).
    """
    r = sensor_readings(spark, tables).dropDuplicates(READING_COLUMNS)
    r = r.withColumn("v", numeric_value()).where(F.col("v").isNotNull())
    q = F.percentile_approx("v", QUANTILES, accuracy)
    return r.groupBy("subsystem", "sensor", "parameter").agg(F.count(F.lit(1)).alias("readings"), q.alias("q")).select(
        "subsystem",
        "sensor",
        "parameter",
        "readings",
        F.col("q")[0].alias("p50"),
        F.col("q")[1].alias("p90"),
        F.col("q")[2].alias("p99"),
    )


def records_per_file(spark: SparkSession, tables: str) -> DataFrame:
    """Stored reading rows per archive file, plus a total row with a null file."""
    r = sensor_readings(spark, tables).select("source_file")
    return r.rollup("source_file").agg(F.count(F.lit(1)).alias("records"))


def load_readings_table(spark: SparkSession, tables: str, out: str | None = None) -> DataFrame:
    """Write the readings as one clean, typed table, stored by UTC day of measurement, and read it back.

    Rows identical in every column count once.  Text that is no number becomes
    null; the row stays.  A day with many rows is split over several files.
    """
    path = out or work_path(spark, "readings_table")
    raw = F.when(F.col("value_raw").rlike(r"^[0-9]+\z"), F.col("value_raw").try_cast("int"))
    typed = sensor_readings(spark, tables).distinct().select(
        utc_day("reading_ts").alias("day"), "reading_ts", "node_id", "subsystem", "sensor", "parameter",
        F.when(raw <= 65535, raw).alias("raw_value"), numeric_value().alias("value"), "source_file",
    )
    typed.hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(path)
    return spark.read.schema(typed.schema).parquet(path).select(*typed.columns)


def node_vs_area_means(spark: SparkSession, tables: str) -> DataFrame:
    """Per node and parameter, the mean of its readings and that of other nodes nearby on the same day.

    An area is a square of 0.05 degrees.  Readings are first added up per node
    and area; what the others measured is the area's total less the node's own.
    Readings without others to compare with are left out.
    """
    what = ["subsystem", "sensor", "parameter"]
    located = _distinct_located(spark, tables).withColumn("v", numeric_value()).where("v is not null and lat is not null and lon is not null")
    area = [F.floor(F.col(c) * AREAS_PER_DEGREE).alias(f"area_{c}") for c in ("lat", "lon")]
    own = located.groupBy("node_id", *what, utc_day("reading_ts").alias("day"), *area).agg(F.count("v").alias("n"), F.sum("v").alias("total"))
    group = Window.partitionBy("area_lat", "area_lon", "day", *what)
    others = own.withColumn("other_n", F.sum("n").over(group) - F.col("n")).withColumn("other_total", F.sum("total").over(group) - F.col("total"))
    return others.where("other_n > 0").groupBy("node_id", *what).agg(
        F.sum("n").alias("readings"),
        (F.sum("total") / F.sum("n")).alias("node_mean"),
        (F.sum(F.col("n") * F.col("other_total") / F.col("other_n")) / F.sum("n")).alias("area_mean"),
    )


def dust_alarm_episodes(spark: SparkSession, tables: str) -> DataFrame:
    """Per sensor, its fine-dust alarms: runs of high readings with no low one between them, and when each cleared.

    Middling readings neither count nor interrupt.  Of several readings of a
    sensor at one time the greatest counts, so repeated rows change nothing.
    An alarm that no low reading has cleared yet has no ``cleared_ts``.
    """
    sensor = ["node_id", "subsystem", "sensor"]
    dust = sensor_readings(spark, tables).where(F.col("parameter") == "pm2_5").withColumn("value", numeric_value())
    series = dust.where(F.col("value").isNotNull()).groupBy(*sensor, "reading_ts").agg(F.max("value").alias("value"))
    telling = series.where((F.col("value") > DUST_HIGH) | (F.col("value") < DUST_LOW))
    stages = [Stage(F.col("value") > DUST_HIGH, DUST_READINGS), Stage(F.col("value") < DUST_LOW)]
    rows = staged(stored(telling, "dust-readings"), sensor, "reading_ts", stages)
    high, low = F.when(F.col("stage") == 0, F.col("reading_ts")), F.when(F.col("stage") == 1, F.col("reading_ts"))
    episodes = rows.groupBy(*sensor, "opened").agg(
        F.min(high).alias("start_ts"), F.max(high).alias("end_ts"), F.count(high).alias("readings"), F.max("value").alias("max_value"), F.min(low).alias("cleared_ts")
    )
    return episodes.where(F.col("readings") >= DUST_READINGS).drop("opened")
