"""Wait forecasts: as good as promised on the generated log, and blind to what comes later."""

from pyspark.sql import functions as F

from aedes.operators import wait_forecast as wf
from aedes.operators import waits as wt
from aedes.plans.jobs import Inputs
from aedes.session import materialize
from tests.conftest import rows


def test_error_bound_and_no_look_ahead(spark, sf001):
    trend = materialize(wt.hourly_wait_trend(Inputs(spark, sf001).clean_waits()))
    found = wf.forecast_hospital_waits(trend)
    error = wf.forecast_errors(found).first()
    assert error["forecast_error"] <= 1.05 * error["baseline_error"]
    assert found.where("predicted_minutes is null or isnan(predicted_minutes) or predicted_minutes < 0").isEmpty()

    hours = sorted({r["hour_start"] for r in found.collect()})
    cut = F.lit(hours[len(hours) // 2])
    later = F.when(F.col("hour_start") >= cut, F.col("avg_wait_minutes") * 7 + 100).otherwise(F.col("avg_wait_minutes"))
    changed = wf.forecast_hospital_waits(trend.withColumn("avg_wait_minutes", later))
    known = lambda df: rows(df.where(F.col("hour_start") <= cut), "hospital_name", "hour_start", "predicted_minutes")
    assert known(found) == known(changed)
    assert rows(found, "predicted_minutes") != rows(changed, "predicted_minutes")


def test_few_rows(spark):
    schema = "hospital_name string, hour_start timestamp_ntz, avg_wait_minutes double"
    data = [("A", "2026-05-01 10:00:00", 20.0), ("A", "2026-05-20 10:00:00", 50.0), ("B", "2026-05-20 10:00:00", 5.0)]
    trend = spark.createDataFrame(data, "hospital_name string, at string, avg_wait_minutes double").select(
        "hospital_name", F.col("at").cast("timestamp_ntz").alias("hour_start"), "avg_wait_minutes")
    assert [(r[0], r[2], r[3]) for r in wf.forecast_hospital_waits(trend).collect()] == [("A", 50.0, 20.0)]
    assert wf.forecast_hospital_waits(spark.createDataFrame([], schema)).count() == 0
