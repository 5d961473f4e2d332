"""Jobs without a fixed answer, checked by accuracy bounds, held-out error and laws."""

import math

from pyspark.sql import functions as F

from telemark.operators import energy as energy_ops
from telemark.plans import archive, dwell, energy


def test_vehicle_estimates_within_five_percent(spark, sf001):
    est = {(r.lat_bin, r.lon_bin): r.vehicles_est for r in dwell.approx_vehicles_per_cell(spark, sf001).collect()}
    exact = {(r.lat_bin, r.lon_bin): r.vehicles for r in dwell.busiest_cells(spark, sf001, k=10**9).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_power_quantiles_within_rank_band(spark, odd):
    held = energy_ops.power_series(energy_ops.conform_readings(spark.read.parquet(f"{odd}/meter_readings.parquet")))
    values = {}
    for r in held.filter(F.col("p_kw").isNotNull()).select("home_id", "p_kw").collect():
        values.setdefault(r.home_id, []).append(r.p_kw)
    for r in energy.approx_power_quantiles(spark, odd).collect():
        vals = sorted(values[r.home_id])
        n = len(vals)
        assert r.n == n
        for q, got in [(0.5, r.p50_kw), (0.9, r.p90_kw), (0.99, r.p99_kw)]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def _forecast_vs_naive(spark, root):
    hourly = energy.hourly_energy(spark, root).filter(F.col("energy_kwh").isNotNull())
    fc = energy.consumption_forecast(spark, root)
    actual = hourly.filter(
        (F.col("hour_local") >= F.lit("2025-01-18 00:00:00").cast("timestamp_ntz"))
        & (F.col("hour_local") < F.lit("2025-01-25 00:00:00").cast("timestamp_ntz"))
    )
    naive = hourly.select(
        "home_id", (F.col("hour_local") + F.expr("INTERVAL 7 DAYS")).alias("hour_local"), F.col("energy_kwh").alias("naive")
    )
    scored = fc.join(actual, on=["home_id", "hour_local"]).join(naive, on=["home_id", "hour_local"], how="left")
    row = scored.agg(
        F.avg(F.abs(F.col("predicted_kwh") - F.col("energy_kwh"))).alias("model"),
        F.avg(F.abs(F.coalesce("naive", F.lit(0.0)) - F.col("energy_kwh"))).alias("naive"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    return fc, row


def test_forecast_beats_last_week(spark, sf001):
    fc, row = _forecast_vs_naive(spark, sf001)
    assert fc.filter(F.col("predicted_kwh").isNull() | (F.col("predicted_kwh") < 0)).count() == 0
    per_home = fc.groupBy("home_id").count().collect()
    assert all(r["count"] == 168 for r in per_home)
    if row.n:
        assert row.model <= row.naive


def test_payload_audit_law(spark, odd):
    for r in archive.frame_payload_audit(spark, odd).collect():
        assert r.null_payload + r.empty_payload + r.decodable + r.broken == r.rows


def test_place_clusters_stay_within_vehicle_dwell(spark, sf001):
    places = dwell.place_clusters(spark, sf001)
    totals = {r.vin: r.total_seconds for r in dwell.vehicle_dwell_summary(spark, sf001).collect()}
    for r in places.groupBy("vin").agg(F.sum("parked_seconds").alias("s")).collect():
        assert r.s <= totals[r.vin] + 1e-6
    assert places.filter(F.col("place_rank") == 1).count() == places.select("vin").distinct().count()
