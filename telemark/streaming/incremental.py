"""Order-dependent results kept exact under late arrivals: dwell and held power.

Both results depend on each key's rows in time order, so a late row changes
values around it. Rows are stored by UTC day; a result is stored per
(key, day) chunk and versioned by the micro-batch that computed it. Each batch
recomputes only the chunks its rows can affect:

* dwell: the days with new fixes, and the vehicle's last day with fixes before
  each of them, whose last interval may now end earlier;
* power: the days with new readings, the day after each whose last reading is
  new, and later days only as far as the state that they start in has changed.
  Short summaries of all days of a home tell these states without its readings.

With lateness bounded (hours to days), a batch rereads a bounded span. Every
batch writes under its own batch id, so a replayed batch overwrites its own
output, and a read keeps the newest version of each chunk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telemark.operators import dwell as dwell_ops
from telemark.operators import energy as energy_ops
from telemark.operators.sequence import BUCKET, day_bucket
from telemark.operators.spikes import MAX_STEP_KW, chunk_keys, chunk_starts, hold_chunks, summarise_chunks
from telemark.schemas import METER_READINGS, VEHICLE_TELEMETRY
from telemark.session import path_exists, shared_dir, use_utc
from telemark.streaming.jobs import _drain, arrivals

VEHICLE = ["_vn", "_vv"]
HOME = ["_k0n", "_k0v"]
HOME_DAY = [*HOME, BUCKET]


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the newest batch version of every chunk ``keys``."""
    newest = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(newest, on=[*keys, "batch_id"])


def _vehicle(df: DataFrame) -> DataFrame:
    return df.withColumns({"_vn": F.col("vin").isNull(), "_vv": F.coalesce(F.col("vin"), F.lit(""))})


def _by_day(rows: DataFrame, day: str = "_day") -> DataFrame:
    """Rows laid out by day, so that a read of few days skips the other row groups without a file for each day."""
    return rows.repartitionByRange(day).sortWithinPartitions(day)


def _dwell_batch(output: str):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        new = _vehicle(dwell_ops.grid_bins(batch)).withColumn("_day", day_bucket(F.col("reading_ts"))).persist()
        if new.isEmpty():
            new.unpersist()
            return
        _by_day(new).write.mode("overwrite").parquet(f"{output}/fixes/batch_id={batch_id}")
        new.groupBy(*VEHICLE, "_day").agg(F.min("reading_ts").alias("first_ts")).write.mode("overwrite").parquet(f"{output}/days/batch_id={batch_id}")
        # One row per vehicle and day tells which days change, and when the next day's first fix ends the last interval.
        days = spark.read.parquet(f"{output}/days").filter(F.col("batch_id") <= batch_id).join(new.select(*VEHICLE).distinct(), on=VEHICLE, how="left_semi")
        in_order = Window.partitionBy(*VEHICLE).orderBy("_day")
        changed = (
            days.groupBy(*VEHICLE, "_day").agg(F.min("first_ts").alias("first_ts"), F.max(F.col("batch_id") == batch_id).alias("_new"))
            .select(*VEHICLE, "_day", "_new", F.lead("first_ts").over(in_order).alias("_next_day_ts"), F.lead("_new").over(in_order).alias("_next_new"))
            .filter("_new or _next_new").drop("_new", "_next_new").persist()
        )
        touched = [r[0] for r in changed.select("_day").distinct().collect()]
        rows = spark.read.parquet(f"{output}/fixes").filter((F.col("batch_id") <= batch_id) & F.col("_day").isin(touched)).join(changed, on=[*VEHICLE, "_day"])
        within = Window.partitionBy(*VEHICLE, "_day").orderBy("reading_ts", "seq")
        contrib = (
            rows.withColumn("next_ts", F.coalesce(F.lead("reading_ts").over(within), "_next_day_ts"))
            .filter(F.col("next_ts").isNotNull())
            .groupBy(*VEHICLE, "vin", "_day", "lat_bin", "lon_bin")
            .agg(F.sum(dwell_ops.interval_micros()).alias("dwell_us"))
        )
        contrib.write.mode("overwrite").parquet(f"{output}/contrib/batch_id={batch_id}")
        changed.select(*VEHICLE, "_day").write.mode("overwrite").parquet(f"{output}/chunks/batch_id={batch_id}")
        for df in (new, changed):
            df.unpersist()

    return process


def dwell_table(spark: SparkSession, output: str) -> DataFrame:
    """Current dwell per (vin, lat_bin, lon_bin) from the newest version of every chunk; empty before the first valid fix."""
    if not path_exists(spark, f"{output}/chunks"):
        return spark.createDataFrame([], "vin string, lat_bin long, lon_bin long, seconds_parked double")
    chunks = spark.read.parquet(f"{output}/chunks")
    newest = chunks.groupBy(*VEHICLE, "_day").agg(F.max("batch_id").alias("batch_id"))
    contrib = spark.read.parquet(f"{output}/contrib").join(newest, on=[*VEHICLE, "_day", "batch_id"])
    return contrib.groupBy("vin", "lat_bin", "lon_bin").agg(
        (F.sum("dwell_us") / F.lit(dwell_ops.MICROS_PER_SECOND)).alias("seconds_parked")
    )


def run_cell_dwell(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Keep per-vehicle, per-cell dwell current as fixes arrive, late ones included."""
    use_utc(spark)
    writer = arrivals(spark, landing, VEHICLE_TELEMETRY, files_per_batch).writeStream.foreachBatch(_dwell_batch(output))
    _drain(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return dwell_table(spark, output)


def _changed_readings(spark: SparkSession, output: str, batch_id: int, homes: DataFrame) -> DataFrame:
    """(home, day) chunks whose raw power this batch changes, each with the home's last reading before it.

    ``apart`` tells that the day of that reading is not among the changed ones.
    """
    days = spark.read.parquet(f"{output}/days").filter(F.col("batch_id") <= batch_id).join(homes, on=HOME, how="left_semi")
    in_order = Window.partitionBy(*HOME).orderBy(BUCKET)
    earlier = lambda c: F.lag(c).over(in_order)
    return (
        days.groupBy(*HOME_DAY)
        .agg(F.max("last").alias("last"), F.max(F.col("batch_id") == batch_id).alias("new"), (F.max_by("batch_id", "last") == batch_id).alias("ends_new"))
        .withColumns({"before": earlier("last"), "changed": F.col("new") | F.coalesce(earlier("ends_new"), F.lit(False))})
        .withColumn("apart", ~F.coalesce(earlier("changed"), F.lit(False)))
        .filter("changed").select(*HOME_DAY, "before", "apart")
    )


def _power_batch(output: str, max_step: float):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        shared_dir(spark)
        new = chunk_keys(energy_ops.conform_readings(batch).select("home_id", "ts", "seq", "e_daily")).persist()
        if new.isEmpty():
            new.unpersist()
            return
        at = f"batch_id={batch_id}"
        _by_day(new, BUCKET).write.mode("overwrite").parquet(f"{output}/readings/{at}")
        new.groupBy(*HOME_DAY).agg(F.max(F.struct("ts", "seq", "e_daily")).alias("last")).write.mode("overwrite").parquet(f"{output}/days/{at}")
        homes = new.select(*HOME).distinct()
        changed = _changed_readings(spark, output, batch_id, homes).persist()
        touched = [r[0] for r in changed.select(BUCKET).distinct().collect()]
        stored = spark.read.parquet(f"{output}/readings").filter((F.col("batch_id") <= batch_id) & F.col(BUCKET).isin(touched))
        rows = stored.join(changed, on=HOME_DAY, how="left_semi").select("home_id", "ts", "seq", "e_daily", F.lit(False).alias("_prior"))
        priors = changed.filter("apart and before is not null").select(
            F.when(~F.col("_k0n"), F.col("_k0v")).alias("home_id"), "before.*", F.lit(True).alias("_prior"))
        stepped = energy_ops.raw_power(energy_ops.counter_delta(rows.union(priors), keep_partitioning=True))
        raw = stepped.filter(~F.col("_prior")).select("home_id", "seq", "ts", "raw_kw", *HOME_DAY).persist()
        summarise_chunks(raw, max_step).write.mode("overwrite").parquet(f"{output}/summaries/{at}")

        summaries = spark.read.parquet(f"{output}/summaries").filter(F.col("batch_id") <= batch_id).join(homes, on=HOME, how="left_semi")
        starts = chunk_starts(_latest(summaries, HOME_DAY), max_step).join(changed.select(*HOME_DAY, F.lit(True).alias("changed")), on=HOME_DAY, how="left")
        if path_exists(spark, f"{output}/starts"):
            before = spark.read.parquet(f"{output}/starts").filter(F.col("batch_id") < batch_id).groupBy(*HOME_DAY).agg(
                F.max("batch_id").alias("version"), F.max_by("init", "batch_id").alias("init_before"))
            starts = starts.join(before, on=HOME_DAY, how="left").filter("changed or not (init <=> init_before)")
        else:
            starts = starts.withColumn("version", F.lit(None).cast("int"))
        starts.select(*HOME_DAY, "init", F.when(F.col("changed").isNull(), F.col("version")).alias("version")).write.mode("overwrite").parquet(f"{output}/starts/{at}")

        starts = spark.read.parquet(f"{output}/starts/{at}")
        again = starts.filter("version is not null").select(*HOME_DAY, F.col("version").alias("batch_id"))
        days = [r[0] for r in again.select(BUCKET).distinct().collect()]
        if days:
            same_raw = spark.read.parquet(f"{output}/power").filter((F.col("batch_id") < batch_id) & F.col(BUCKET).isin(days))
            raw_again = raw.unionByName(same_raw.join(again, on=[*HOME_DAY, "batch_id"]).select(*raw.columns))
        else:
            raw_again = raw
        _by_day(hold_chunks(raw_again, starts.drop("version"), max_step), BUCKET).write.mode("overwrite").parquet(f"{output}/power/{at}")
        for df in (new, changed, raw):
            df.unpersist()

    return process


def power_table(spark: SparkSession, output: str) -> DataFrame:
    """Current held power of every reading, from the newest version of every (home, day); empty before the first reading with a time."""
    if not path_exists(spark, f"{output}/power"):
        return spark.createDataFrame([], "home_id string, seq long, ts timestamp, raw_kw double, p_kw double")
    newest = spark.read.parquet(f"{output}/starts").groupBy(*HOME_DAY).agg(F.max("batch_id").alias("batch_id"))
    return spark.read.parquet(f"{output}/power").join(newest, on=[*HOME_DAY, "batch_id"]).select("home_id", "seq", "ts", "raw_kw", "p_kw")


def run_power(spark: SparkSession, landing: str, output: str, checkpoint: str, max_step: float = MAX_STEP_KW, files_per_batch: int | None = 1) -> DataFrame:
    """Keep spike-held power current as readings arrive, recomputing what late readings change."""
    use_utc(spark)
    writer = arrivals(spark, landing, METER_READINGS, files_per_batch).writeStream.foreachBatch(_power_batch(output, max_step))
    _drain(writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    return power_table(spark, output)
