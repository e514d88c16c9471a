"""What part of the archive can be trusted, and what poisoned sales do to a business figure."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.functions.columns import utc_day
from tamperscope.operators import gates as G
from tamperscope.operators.joins import sized_for_broadcast
from tamperscope.operators.windows import HOUR, tumble
from tamperscope.plans.archive_kpis import integrity_kpis
from tamperscope.plans.archive_reports import dedup_archive_replays
from tamperscope.session import checkpoint_root, run_folder, use_utc
from tamperscope.sources.tables import ARCHIVE, ARCHIVE_SCHEMA, read_table

RELEASED_COLUMNS = ["row_key", "tx_id", "user_id", "event_time", "price", "quantity", "category"]
ALL_CATEGORIES = "all"


def release(spark: SparkSession, folder: str, out: str) -> None:
    """Split the archive in ``folder`` into ``released`` and ``withheld`` below the new folder ``out``.

    Withheld rows keep their stored values and carry the first reason that applies: copy
    (a replay of a row that is kept), price or category (the gate that rejects it), or
    alert (a KPI of its hour alerts). Released rows are repaired. Every row is in one of the two.
    """
    use_utc(spark)
    checkpoint_root(spark)
    names = ARCHIVE_SCHEMA.fieldNames()
    kept = dedup_archive_replays(spark, folder).select(*names).checkpoint(eager=True)
    copies = read_table(spark, folder, ARCHIVE).select(*names).exceptAll(kept)
    alerting = sized_for_broadcast(integrity_kpis(spark, folder).filter("is_anomaly").select("window_start").distinct())
    as_stored = {f"stored_{name}": F.col(name) for name in ("price", "quantity")}
    gated = tumble(G.repaired_and_gated(kept.withColumns(as_stored)), HOUR).join(
        alerting.withColumn("alert", F.lit("alert")), "window_start", "left").withColumn(
        "reason", F.coalesce("reject_reason", "alert"))
    gated.filter("reason is null").select(*RELEASED_COLUMNS).write.parquet(f"{out}/released")
    rejected = gated.filter("reason is not null").withColumns(
        {name: F.col(f"stored_{name}") for name in ("price", "quantity")})
    rejected.select(*names, "reason").unionByName(copies.withColumn("reason", F.lit("copy"))).write.parquet(f"{out}/withheld")


def release_trusted_data(spark: SparkSession, folder: str) -> DataFrame:
    """The archived rows fit for further use; the others are stored beside them for review."""
    out = run_folder(spark, "trusted")
    release(spark, folder, out)
    return spark.read.parquet(f"{out}/released")


def poisoning_impact(spark: SparkSession, folder: str) -> DataFrame:
    """How far poisoned sales that pass the gates move the mean sale, per day and category.

    Each day also has a row for all its categories. It is summed from the rows of the
    categories, so the archive is aggregated once.
    """
    accepted, _ = G.split(G.repaired_and_gated(dedup_archive_replays(spark, folder)))
    clean = ~F.coalesce("is_poisoned", F.lit(False))
    value = F.col("price") * F.col("quantity")
    groups = (accepted.filter("price is not null and quantity is not null")
              .groupBy(utc_day("event_time").alias("day"), "category")
              .agg(F.count("*").alias("sales"), F.count_if("is_poisoned").alias("poisoned_sales"),
                   F.sum(value).alias("total"), F.sum(F.when(clean, value)).alias("clean_total")))
    both = groups.withColumn("category", F.explode(F.array("category", F.lit(ALL_CATEGORIES))))
    sums = both.groupBy("day", "category").agg(
        *[F.sum(name).alias(name) for name in ("sales", "poisoned_sales", "total", "clean_total")])
    n_clean = F.col("sales") - F.col("poisoned_sales")
    means = sums.withColumns({"mean_value": F.col("total") / F.col("sales"),
                              "clean_mean_value": F.when(n_clean > 0, F.col("clean_total") / n_clean)})
    return means.select("day", "category", "sales", "poisoned_sales", "mean_value", "clean_mean_value",
                        F.when(F.col("clean_mean_value") != 0, F.col("mean_value") / F.col("clean_mean_value")).alias("distortion"))
