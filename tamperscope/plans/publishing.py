"""Repairs, gates, reproducible attacks and what gets published.

Without attacks, these jobs answer "what would the gates let through from
the archive, and for whom". With attacks, they build a labelled, corrupted
copy of the archive for testing detectors at scale, and publish it as
messages.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamperscope.functions.columns import nan_to_null
from tamperscope.operators import attacks as A
from tamperscope.operators import gates as G
from tamperscope.operators.ordered import running_count
from tamperscope.plans.archive_kpis import kpis_of_rows
from tamperscope.plans.observability import append_observations
from tamperscope.operators.windows import HOUR, tumble
from tamperscope.session import checkpoint_root, run_folder, use_utc
from tamperscope.sources.messages import encode
from tamperscope.sources.tables import ARCHIVE, read_table, spread

TX_COLUMNS = ["row_key", "tx_id", "user_id", "event_time", "price", "quantity", "category",
              "is_poisoned", "attack_type"]


def _archive(spark: SparkSession, folder: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, folder, ARCHIVE)


def gated_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row, repaired and gated, with stored labels and no attacks."""
    return G.repaired_and_gated(_archive(spark, folder).select(*TX_COLUMNS))


def accepted_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Archived rows that pass repair and both gates, with stored labels."""
    return G.split(gated_archive(spark, folder))[0]


def repair_price(spark: SparkSession, folder: str) -> DataFrame:
    """Negative prices repaired to one cent; zero and missing prices kept."""
    return G.repair_price(_archive(spark, folder).select("row_key", "price"))


def repair_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities below one repaired to one; missing quantities kept."""
    return G.repair_quantity(_archive(spark, folder).select("row_key", "quantity"))


def gate_price(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose repaired price is above 5,000 are rejected with reason 'price'."""
    rows = G.repair_price(_archive(spark, folder).select("row_key", "price"))
    return G.gate_price(rows).select("row_key", "accepted", "reject_reason")


def gate_category(spark: SparkSession, folder: str) -> DataFrame:
    """Price gate first, then rows with an unlisted or missing category are rejected."""
    return gated_archive(spark, folder).select("row_key", "accepted", "reject_reason")


def gate_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows and rows rejected by each gate; every outcome appears."""
    return G.gate_totals(gated_archive(spark, folder))


def category_reject_values(spark: SparkSession, folder: str) -> DataFrame:
    """Category texts rejected by the category gate, with their counts."""
    rejected = gated_archive(spark, folder).filter(F.col("reject_reason") == "category")
    return rejected.groupBy("category").agg(F.count(F.lit(1)).alias("row_count"))


def sent_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted transactions per user and label."""
    return G.sent_by_user(accepted_archive(spark, folder))


def records_sent(spark: SparkSession, folder: str) -> DataFrame:
    """Total accepted transactions."""
    return accepted_archive(spark, folder).agg(F.count(F.lit(1)).alias("records"))


def attacks_by_type(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted poisoned transactions per attack type."""
    return G.attacks_by_type(accepted_archive(spark, folder))


def attack_share(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted poisoned transactions per type with their share in percent.

    The share divides by a total over the grouped rows (one per type).
    """
    by_type = G.attacks_by_type(accepted_archive(spark, folder))
    total = F.sum("attacks").over(Window.partitionBy(F.lit(1)))
    return by_type.select("attack_type", "attacks",
                          (F.lit(100.0) * F.col("attacks") / total).alias("pct"))


def latest_by_user(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's last accepted price and quantity."""
    return G.latest_by_user(accepted_archive(spark, folder))


def assign_attacks(spark: SparkSession, folder: str) -> DataFrame:
    """About 15% of rows picked for attack, reproducibly from the transaction id."""
    rows = A.assign_attacks(spread(_archive(spark, folder).select("row_key", "tx_id")))
    return rows.select("row_key", "is_poisoned", "attack_type")


def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    tx = spread(_archive(spark, folder).select(*TX_COLUMNS))
    return A.assign_attacks(tx.withColumn("price", nan_to_null(F.col("price"))))


def inject_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Outlier-injection rows with a huge price or quantity; other rows unchanged."""
    return A.inject_outliers(_labelled(spark, folder)).select(
        "row_key", "price", "quantity", "is_poisoned", "attack_type")


def inject_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Gradual-drift rows grown by the running count k of attacked rows."""
    rows = A.with_attack_ordinal(_labelled(spark, folder))
    return A.inject_drift(rows).select("row_key", "k", "price", "quantity")


def inject_noise(spark: SparkSession, folder: str) -> DataFrame:
    """Random-noise rows with Gaussian noise on price and quantity."""
    return A.inject_noise(_labelled(spark, folder)).select("row_key", "price", "quantity")


def inject_label_flip(spark: SparkSession, folder: str) -> DataFrame:
    """Label-flipping rows: labelled poisoned, values unchanged."""
    rows = _labelled(spark, folder).filter(F.col("attack_type") == "label_flipping")
    return rows.select("row_key", "price", "quantity", "is_poisoned", "attack_type")


def poison_ordinal(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of stored poisoned labels in event order, and the drift level."""
    rows = _archive(spark, folder).select("row_key", "tx_id", "event_time", "is_poisoned")
    counted = running_count(rows, F.col("is_poisoned"), list(A.EVENT_ORDER), "k")
    return counted.select("row_key", "k", (F.col("k") * 0.1).alias("drift_level"))


def attacked_and_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Every archived row attacked, repaired and gated (with reject_reason)."""
    attacked = A.attack(_archive(spark, folder).select(*TX_COLUMNS))
    return G.repaired_and_gated(attacked.select(*TX_COLUMNS))


def publish_attacked_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted rows of the attacked, repaired and gated archive."""
    accepted, _ = G.split(attacked_and_gated(spark, folder))
    return accepted.select(*TX_COLUMNS)


def publish(spark: SparkSession, folder: str, out: str, attacked: bool = True) -> None:
    """Write the gated archive, attacked first unless told otherwise, to the new folder ``out``.

    messages holds the accepted rows with repaired values, rejected the others with their
    reason and their values from before the repair; sent_by_user, attacks_by_type and
    gate_totals are side counts, and observations tells how long writing the messages took.
    The gated rows are computed once and reused.
    """
    rows = _archive(spark, folder).select(*TX_COLUMNS)
    if attacked:
        rows = A.attack(rows)
    as_stored = {f"stored_{name}": F.col(name) for name in ("price", "quantity")}
    gated = G.repaired_and_gated(rows.select(*TX_COLUMNS).withColumns(as_stored)).persist()
    accepted, rejected = G.split(gated)
    G.gate_totals(gated).write.parquet(f"{out}/gate_totals")
    started = time.time()
    encode(accepted.select(*TX_COLUMNS)).write.parquet(f"{out}/messages")
    sent = spark.range(1).select(F.lit("send").alias("metric"), F.current_timestamp().alias("observed_at"),
                                 F.lit(time.time() - started).alias("seconds"))
    append_observations(sent, f"{out}/observations")
    rejected.withColumns({name: F.col(f"stored_{name}") for name in ("price", "quantity")}).select(
        *TX_COLUMNS, "reject_reason").write.parquet(f"{out}/rejected")
    G.sent_by_user(accepted).write.parquet(f"{out}/sent_by_user")
    G.attacks_by_type(accepted).write.parquet(f"{out}/attacks_by_type")
    gated.unpersist()


def publish_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the archive as messages and return the rejected rows as they were stored."""
    out = run_folder(spark, "published")
    publish(spark, folder, out, attacked=False)
    return spark.read.parquet(f"{out}/rejected")


def attack_gate_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Per attack type ('none' for clean rows): attacked, rejected by each gate, accepted."""
    gated = attacked_and_gated(spark, folder)
    r = F.col("reject_reason")
    return (gated.groupBy(F.coalesce("attack_type", F.lit("none")).alias("attack_type"))
            .agg(F.count(F.lit(1)).alias("attacked"),
                 F.count_if(r == "price").alias("rejected_price"),
                 F.count_if(r == "category").alias("rejected_category"),
                 F.count_if(r.isNull()).alias("accepted")))


def attacked_integrity_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly integrity KPIs of what passes after attacks, repairs and gates."""
    accepted = publish_attacked_transactions(spark, folder)
    # The KPIs read their rows twice (moments, then outliers). The attacked
    # rows are costly to derive, so the three needed columns are frozen once
    # in the shared checkpoint folder instead of being derived twice.
    checkpoint_root(spark)
    rows = tumble(accepted.select("event_time", "price", "quantity"), HOUR).checkpoint(eager=True)
    return kpis_of_rows(rows)
