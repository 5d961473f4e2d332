"""Alarms for vehicles that move while their engine is off, from the live streams of fixes and engine switches.

Both streams feed one query, so one checkpoint covers them. Every batch looks again only at
those times with the engine off that its rows touch, and logs what differs from the alarms so
far: a new alarm, a corrected one, or one that a late row disproves. A batch that runs again
after a failure replaces its own log, so no alarm is raised twice or lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telemark.functions.identity import vehicle_id
from telemark.operators.dwell import valid_fix
from telemark.operators.towing import fixes_while_off, moved_while_off, off_periods
from telemark.schemas import VEHICLE_IGNITION, VEHICLE_TELEMETRY
from telemark.session import path_exists, shared_dir, use_utc
from telemark.streaming.jobs import _drain, arrivals

ROWS = "vin string, at long, seq long, latitude double, longitude double, ignition_on boolean"
LOG = "vin string, since long, moved long, latitude double, longitude double, active boolean"
PERIOD = ["vin", "since"]


def _arriving(spark: SparkSession, fixes: str, switches: str, files_per_batch: int) -> DataFrame:
    """Usable rows of both streams; only switches have ``ignition_on``."""
    seen = arrivals(spark, fixes, VEHICLE_TELEMETRY, files_per_batch).where(valid_fix()).where("vin is not null and not (latitude = 0 and longitude = 0)").select(
        vehicle_id(F.col("vin")).alias("vin"), F.unix_micros("reading_ts").alias("at"), "seq", "latitude", "longitude", F.lit(None).cast("boolean").alias("ignition_on"))
    none = F.lit(None).cast("double")
    switched = arrivals(spark, switches, VEHICLE_IGNITION, files_per_batch).where("vin is not null and event_ts is not null and ignition_on is not null").select(
        vehicle_id(F.col("vin")).alias("vin"), F.unix_micros("event_ts").alias("at"), "seq", none.alias("latitude"), none.alias("longitude"), "ignition_on")
    return seen.union(switched)


def _log(spark: SparkSession, output: str, before: int | None = None) -> DataFrame:
    """The newest entry of every alarm, of batches before a given one."""
    if not path_exists(spark, f"{output}/log"):
        return spark.createDataFrame([], LOG)
    log = spark.read.schema(f"{LOG}, batch_id long").parquet(f"{output}/log")
    if before is not None:
        log = log.where(F.col("batch_id") < before)
    entry = F.struct("moved", "latitude", "longitude", "active")
    return log.groupBy(*PERIOD).agg(F.max_by(entry, "batch_id").alias("entry")).select(*PERIOD, "entry.*")


def _alarm_batch(output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        new = batch.persist()
        if new.isEmpty():
            new.unpersist()
            return
        for name, rows in (("fixes", new.where("ignition_on is null")), ("switches", new.where("ignition_on is not null"))):
            rows.repartitionByRange("at").sortWithinPartitions("at").write.mode("overwrite").parquet(f"{output}/{name}/batch_id={batch_id}")
        vehicles = new.select("vin").distinct()
        stored = lambda name, last: spark.read.schema(f"{ROWS}, batch_id long").parquet(f"{output}/{name}").where(F.col("batch_id") <= last).join(vehicles, "vin", "left_semi")
        periods = off_periods(stored("switches", batch_id)).persist()
        same = off_periods(stored("switches", batch_id - 1)).withColumn("same", F.lit(True))
        changed = periods.join(same, (periods.vin == same.vin) & (periods.since == same.since) & periods.until.eqNullSafe(same.until), "left_anti")
        seen = fixes_while_off(new.where("ignition_on is null"), periods).select(*PERIOD)
        touched = periods.join(changed.select(*PERIOD).union(seen), PERIOD, "left_semi").persist()
        # Only fixes from the first touched period on are read.
        start = touched.agg(F.min("since")).first()[0]
        fixes = stored("fixes", batch_id).where(F.col("at") >= F.lit(start)) if start is not None else stored("fixes", -1)
        found = moved_while_off(fixes, touched).withColumn("active", F.lit(True)).persist()
        known = _log(spark, output, batch_id).join(vehicles, "vin", "left_semi").persist()
        stands = periods.join(touched, PERIOD, "left_anti").select(*PERIOD).union(found.select(*PERIOD))
        withdrawn = known.where("active").join(stands, PERIOD, "left_anti").withColumn("active", F.lit(False))
        raised = found.join(known, found.columns, "left_anti")
        # The few alarms are dealt anew to few files; a coalesce would compute them all in as few tasks.
        raised.unionByName(withdrawn).hint("rebalance").write.mode("overwrite").parquet(f"{output}/log/batch_id={batch_id}")
        for df in (new, periods, touched, found, known):
            df.unpersist()

    return process


def alarm_table(spark: SparkSession, output: str) -> DataFrame:
    """Alarms that stand: vin, off_since, moved_at, latitude, longitude."""
    return _log(spark, output).where("active").select(
        "vin", F.timestamp_micros("since").alias("off_since"), F.timestamp_micros("moved").alias("moved_at"), "latitude", "longitude")


def run_moved_engine_off(spark: SparkSession, fixes: str, switches: str, output: str, checkpoint: str, files_per_batch: int = 100) -> DataFrame:
    """Bring the alarms up to date with the files that have arrived in both landing folders, and return those that stand.

    There is one alarm for each time with the engine off in which a vehicle is seen more than
    500 m from where it was seen first. ``output``/log tells when each was raised or withdrawn.
    """
    use_utc(spark)
    writer = _arriving(spark, fixes, switches, files_per_batch).writeStream.foreachBatch(_alarm_batch(output)).option("checkpointLocation", checkpoint)
    _drain(writer.trigger(availableNow=True).start())
    return alarm_table(spark, output)
