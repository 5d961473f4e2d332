"""Streaming telemetry jobs.

Each job reads arriving Parquet files with a declared schema, keeps its state
in a checkpoint folder, and writes to an output folder; a restart with the
same folders resumes exactly where the last committed batch ended. The
``run_*`` functions drain what has arrived (``availableNow``) and return the
resulting table; ``start_*`` forms take a trigger for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from telemark.functions.formatting import grouped_whole
from telemark.functions.localtime import DEFAULT_TZ, epoch_instant, local_date, valid_epoch
from telemark.operators import curate
from telemark.operators.dwell import nan_to_null, valid_fix
from telemark.schemas import IMAGES, METER_READINGS, VEHICLE_TELEMETRY
from telemark.session import path_exists, use_utc

# Lateness limit of the hourly fix counts, in hours.
LATENESS_HOURS = 2


def arrivals(spark: SparkSession, landing: str, schema, files_per_batch: int | None = 1) -> DataFrame:
    """A stream over Parquet files dropped into ``landing``, oldest file first; without a limit, a batch takes all that have arrived."""
    reader = spark.readStream.schema(schema)
    return (reader if files_per_batch is None else reader.option("maxFilesPerTrigger", files_per_batch)).parquet(landing)


def _drain(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def _trigger(writer, available_now: bool, interval: str):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)


def start_ingest_telemetry(
    spark: SparkSession, landing: str, output: str, checkpoint: str, available_now: bool = True, interval: str = "1 minute",
    files_per_batch: int | None = 1,
) -> StreamingQuery:
    """Append arriving fixes to the curated table and invalid ones to the quarantine.

    A row is a repeat if its ``seq`` was stored before, however late it arrives, so no valid
    fix is lost. Each batch has a folder of its own in both tables; a batch that runs again
    after a failure replaces it.
    """
    use_utc(spark)

    def stored(table: str, batch_id: int) -> DataFrame:
        if not path_exists(spark, f"{output}/{table}"):
            return spark.createDataFrame([], "seq long")
        return spark.read.schema("seq long, batch_id long").parquet(f"{output}/{table}").filter(F.col("batch_id") < batch_id).select("seq")

    def store(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        tagged = batch.withColumn("reason", curate.telemetry_reason()).dropDuplicates(["seq"])
        span = batch.agg(F.min("seq"), F.max("seq")).first()
        before = stored("table", batch_id).union(stored("quarantine", batch_id))
        new = tagged.join(before.filter(F.col("seq").between(span[0], span[1])), "seq", "left_anti").select(tagged.columns)
        curated = new.filter(F.col("reason").isNull()).drop("reason").withColumn("reading_date", F.to_date("reading_ts"))
        curated.write.mode("overwrite").partitionBy("reading_date").parquet(f"{output}/table/batch_id={batch_id}")
        new.filter(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{output}/quarantine/batch_id={batch_id}")
        batch.unpersist()

    raw = arrivals(spark, landing, VEHICLE_TELEMETRY, files_per_batch)
    return _trigger(raw.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint), available_now, interval).start()


def run_ingest_telemetry(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Drain arrived fixes into the curated table; return the curated table."""
    _drain(start_ingest_telemetry(spark, landing, output, checkpoint, files_per_batch=files_per_batch))
    from telemark.plans.ingest import CURATED_TELEMETRY

    return spark.read.schema(CURATED_TELEMETRY).parquet(output + "/table").select(*[f.name for f in CURATED_TELEMETRY.fields])


def _complete(agg: DataFrame, output: str, checkpoint: str, available_now: bool, interval: str) -> StreamingQuery:
    """Write a complete-mode aggregate by replacing the output table each batch (idempotent)."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = agg.writeStream.outputMode("complete").foreachBatch(replace).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now, interval).start()


def run_latest_totals(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Per home: first and last reading time and the lifetime total of the last reading.

    State is one row per home; a late reading never displaces a later one,
    as the maximum is taken over (ts, seq).
    """
    use_utc(spark)
    rows = arrivals(spark, landing, METER_READINGS, files_per_batch).filter(F.col("ts").isNotNull())
    agg = rows.groupBy("home_id").agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.max(F.struct("ts", "seq", nan_to_null(F.col("last_meter_consumption")).alias("e_total"))).alias("_last"),
    )
    _drain(_complete(agg, output, checkpoint, True, "1 minute"))
    table = spark.read.parquet(output)
    return table.select(
        "home_id", "first_ts", "last_ts", F.col("_last.e_total").alias("latest_total")
    ).withColumn("latest_total_text", grouped_whole(F.col("latest_total")))


def run_day_counts(spark: SparkSession, landing: str, output: str, checkpoint: str, tz: str = DEFAULT_TZ, files_per_batch: int | None = 1) -> DataFrame:
    """Frames per camera and local day, from frame metadata only."""
    use_utc(spark)
    frames = arrivals(spark, landing, IMAGES, files_per_batch).select("source", "timestamp").filter(valid_epoch(F.col("timestamp")))
    agg = frames.groupBy("source", local_date(epoch_instant(F.col("timestamp")), tz).alias("day_local")).agg(
        F.count(F.lit(1)).alias("n")
    )
    _drain(_complete(agg, output, checkpoint, True, "1 minute"))
    return spark.read.parquet(output).select("source", "day_local", "n")


def run_last_position(spark: SparkSession, landing: str, output: str, checkpoint: str, files_per_batch: int | None = 1) -> DataFrame:
    """Latest valid position per vehicle; a late fix wins only if later by (reading_ts, seq)."""
    use_utc(spark)
    fixes = arrivals(spark, landing, VEHICLE_TELEMETRY, files_per_batch).filter(valid_fix())
    agg = fixes.groupBy("vin").agg(F.max(F.struct("reading_ts", "seq", "latitude", "longitude")).alias("p"))
    _drain(_complete(agg, output, checkpoint, True, "1 minute"))
    return spark.read.parquet(output).select("vin", "p.reading_ts", "p.latitude", "p.longitude", "p.seq")


def _hourly_batch(output: str, lateness_hours: int):
    def process(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        state_dir = output + "/_watermark"
        before = F.lit(None).cast("timestamp")
        if path_exists(spark, state_dir):
            prior = spark.read.parquet(state_dir).filter(F.col("batch_id") < batch_id).agg(F.max("seen").alias("m"))
            before = prior.collect()[0]["m"]
            before = F.lit(before).cast("timestamp") if before is not None else F.lit(None).cast("timestamp")
        valid = batch.filter(valid_fix()).withColumn("_hb", F.date_trunc("minute", "received_at"))
        # Greatest reading time among earlier rows in (received_at, seq) order: within the
        # arrival minute by a window, across minutes from per-minute maxima (one row each).
        earlier = Window.partitionBy("_hb").orderBy("received_at", "seq").rowsBetween(Window.unboundedPreceding, -1)
        hours = valid.groupBy("_hb").agg(F.max("reading_ts").alias("_hmax"))
        prior_hours = hours.select(
            "_hb", F.max("_hmax").over(Window.orderBy("_hb").rowsBetween(Window.unboundedPreceding, -1)).alias("_prev")
        )
        seen = F.greatest(F.max("reading_ts").over(earlier), F.col("_prev"), before)
        judged = valid.join(prior_hours, on="_hb").withColumn("_seen", seen)
        late = F.col("_seen").isNotNull() & (
            F.col("reading_ts") < F.col("_seen") - F.expr(f"INTERVAL {lateness_hours} HOURS")
        )
        judged = judged.withColumn("late", late).drop("_hb", "_prev", "_seen").persist()
        counts = (
            judged.filter(~F.col("late"))
            .groupBy("vin", F.date_trunc("hour", "reading_ts").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("n"))
        )
        counts.write.mode("overwrite").parquet(f"{output}/counts/batch_id={batch_id}")
        judged.filter(F.col("late")).drop("late").write.mode("overwrite").parquet(f"{output}/late/batch_id={batch_id}")
        newest = valid.agg(F.max("reading_ts").alias("m")).select(F.greatest(F.col("m"), before).alias("seen"))
        newest.write.mode("overwrite").parquet(f"{state_dir}/batch_id={batch_id}")
        judged.unpersist()

    return process


def run_hourly_fixes_watermarked(
    spark: SparkSession, landing: str, output: str, checkpoint: str, lateness_hours: int = LATENESS_HOURS,
    files_per_batch: int | None = 1,
) -> DataFrame:
    """Valid fixes per vehicle and UTC hour with a lateness limit; later rows set aside.

    Rows are judged in arrival order (received_at, then seq): a fix is late
    when its reading time is more than ``lateness_hours`` before the greatest
    reading time of the valid rows that arrived before it. So a batch must hold
    all files that share a span of arrival times. Every batch writes
    its counts, late rows and watermark under its batch id, so a replayed
    batch overwrites its own output.
    """
    use_utc(spark)
    source = arrivals(spark, landing, VEHICLE_TELEMETRY, files_per_batch)
    writer = source.writeStream.foreachBatch(_hourly_batch(output, lateness_hours)).option("checkpointLocation", checkpoint)
    _drain(writer.trigger(availableNow=True).start())
    return hourly_fix_counts(spark, output, lateness_hours=lateness_hours)


def hourly_fix_counts(spark: SparkSession, output: str, finalised_only: bool = False, lateness_hours: int = LATENESS_HOURS) -> DataFrame:
    """Counts per (vin, hour), and whether the watermark has passed the hour's end, so that no later row can change it.

    ``finalised_only`` leaves out the newest hours, which could still grow.
    """
    counts = spark.read.parquet(output + "/counts").groupBy("vin", "hour_start").agg(F.sum("n").cast("long").alias("n"))
    seen = spark.read.parquet(output + "/_watermark").agg(F.max("seen")).scalar()
    final = F.col("hour_start") + F.expr("INTERVAL 1 HOUR") <= seen - F.expr(f"INTERVAL {lateness_hours} HOURS")
    counts = counts.withColumn("is_final", F.coalesce(final, F.lit(False)))
    return counts.where("is_final") if finalised_only else counts
