"""Laws the results obey whatever the data: bounds, totals, partitioning."""

import math

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from tamperscope.plans import archive_kpis as AK
from tamperscope.plans import archive_reports as AR
from tamperscope.plans import publishing as PB
from tamperscope.sources import tables
from tamperscope.sources.tables import read_table


def test_six_rows_per_window_and_bounds(spark, odd):
    kpis = AK.integrity_kpis(spark, odd)
    per_window = kpis.groupBy("window_start").count()
    assert per_window.filter("count != 6").count() == 0
    assert kpis.filter((F.col("kpi_name") == "anomaly_rate") & (F.col("kpi_value") >= 0.16)).count() == 0
    stats = AK.window_stats_job(spark, odd)
    z = AK.zscore_max_price(spark, odd).join(stats, "window_start")
    bound = (F.col("n") - 1) / F.sqrt(F.col("n"))
    assert z.filter(F.col("value") > bound + 1e-9).count() == 0


def test_accepted_plus_rejected_is_input(spark, odd):
    total = read_table(spark, odd, "tx_archive").count()
    gated = PB.attacked_and_gated(spark, odd)
    assert gated.count() == total
    outcomes = PB.attack_gate_outcomes(spark, odd).agg(F.sum("attacked"), F.sum("accepted")).first()
    assert outcomes[0] == total
    assert outcomes[1] == PB.publish_attacked_transactions(spark, odd).count()


def test_repartitioning_changes_nothing(spark, odd):
    before = sorted(map(tuple, AK.integrity_kpis(spark, odd).collect()))
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, AK.integrity_kpis(spark, odd).collect()))
        ordinals = sorted(map(tuple, PB.poison_ordinal(spark, odd).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert len(before) == len(after)
    for x, y in zip(before, after):
        for a, b in zip(x, y):
            assert a == b or (isinstance(a, float) and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))
    assert ordinals == sorted(map(tuple, PB.poison_ordinal(spark, odd).collect()))


def test_attack_labels_depend_only_on_tx_id(spark, odd):
    labels = PB.assign_attacks(spark, odd).join(
        read_table(spark, odd, "tx_archive").select("row_key", "tx_id"), "row_key")
    per_tx = labels.groupBy("tx_id").agg(F.count_distinct(F.coalesce("attack_type", F.lit("-"))).alias("k"))
    assert per_tx.filter("k > 1").count() == 0
    share = labels.agg(F.avg(F.col("is_poisoned").cast("double"))).first()[0]
    assert 0.12 < share < 0.18


def test_classifier_beats_chance_on_held_out_rows(spark, sf001):
    scored = AR.train_poison_classifier(spark, sf001)
    test = (scored.filter((F.col("split") == "test") & F.col("is_poisoned").isNotNull())
            .withColumn("label", F.col("is_poisoned").cast("double")))
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(test)
    assert auc > 0.75
    assert scored.count() == read_table(spark, sf001, "tx_archive").count()


def test_classifier_tasks_hold_a_bounded_number_of_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "ROWS_PER_PART", 200, raising=False)
    # Made-up transactions: every fifth one is poisoned and expensive.
    (spark.range(0, 8_000, numPartitions=1).select(
        F.col("id").alias("row_key"), F.timestamp_seconds(F.col("id") * 10).alias("event_time"),
        F.when(F.col("id") % 5 == 0, 900.0).otherwise(F.col("id") % 90 + 1.0).alias("price"),
        (F.col("id") % 7).cast("int").alias("quantity"), (F.col("id") % 5 == 0).alias("is_poisoned"))
     .write.parquet(f"{tmp_path}/tx_archive.parquet"))
    scored = AR.train_poison_classifier(spark, str(tmp_path))
    sizes = [row["count"] for row in scored.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 8_000 and max(sizes) <= 250


def test_approximate_answers_within_their_bounds(spark, sf001):
    tx = read_table(spark, sf001, "tx_archive")
    from tamperscope.functions.columns import utc_day
    exact = tx.groupBy(utc_day("event_time").alias("day")).agg(F.count_distinct("user_id").alias("exact"))
    approx = AR.approx_distinct_users(spark, sf001).join(exact, "day")
    assert approx.filter(F.abs(F.col("users") - F.col("exact")) > 0.05 * F.col("exact")).count() == 0
    q = AR.approx_price_quantiles(spark, sf001).collect()
    assert len(q) == AK.data_volume_job(spark, sf001).count()
