"""The archive is split into released and withheld rows, each row in one of them."""

from pyspark.sql import functions as F

from tamperscope.plans.archive_kpis import integrity_kpis
from tamperscope.plans.releases import release
from tamperscope.sources.tables import ARCHIVE, read_table


def test_every_row_is_released_or_withheld_as_stored(spark, odd, scratch):
    release(spark, odd, f"{scratch}/trusted")
    archive = read_table(spark, odd, ARCHIVE)
    released = spark.read.parquet(f"{scratch}/trusted/released")
    withheld = spark.read.parquet(f"{scratch}/trusted/withheld")
    assert released.count() + withheld.count() == archive.count()
    assert withheld.drop("reason").exceptAll(archive).isEmpty()
    assert {r.reason for r in withheld.select("reason").distinct().collect()} <= {"copy", "price", "category", "alert"}
    hours = integrity_kpis(spark, odd).filter("is_anomaly").select("window_start").distinct()
    assert released.withColumn("window_start", F.date_trunc("hour", "event_time")).join(hours, "window_start").isEmpty()
