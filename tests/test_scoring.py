"""Scores of streamed messages: quality, independence of labels, and going on after a stop."""

import math

from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from test_streams import stream_of
from tamperscope.plans.streams import score_transaction_stream
from tamperscope.sources.tables import ARCHIVE_SCHEMA, MESSAGE_SCHEMA
from tamperscope.streaming.ingest import archive_rows, check, dedup_deliveries
from tamperscope.streaming.runner import finish
from tamperscope.streaming.scoring import score_transactions, start_scoring, train_message_model


def test_outliers_rank_above_clean_messages(spark, sf001, odd):
    for folder in (sf001, odd):
        scores = {r.row_key: r.score for r in score_transaction_stream(spark, folder).collect()}
        accepted = archive_rows(check(dedup_deliveries(spark.read.parquet(f"{folder}/tx_messages.parquet")))).collect()
        assert set(scores) == {r.row_key for r in accepted} and len(accepted) == len(scores)
        assert all(0 <= score <= 1 for score in scores.values())
        bad = [scores[r.row_key] for r in accepted if r.is_poisoned and r.attack_type == "outlier_injection"]
        good = [scores[r.row_key] for r in accepted if r.is_poisoned is False]
        won = sum((x > y) + (x == y) / 2 for x in bad for y in good)
        assert won >= 0.95 * len(bad) * len(good) > 0


def test_labels_change_nothing_and_scoring_goes_on_after_a_stop(spark, odd, scratch):
    messages = spark.read.schema(MESSAGE_SCHEMA).parquet(f"{odd}/tx_messages.parquet")
    train_message_model(spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{odd}/tx_archive.parquet"), f"{scratch}/model")
    relabelled = messages.withColumn("value", F.regexp_replace("value", r'"is_poisoned": ?(true|false)', '"is_poisoned": null'))
    assert relabelled.exceptAll(messages).count() > 0
    for name, rows in (("stored", messages), ("relabelled", relabelled)):
        for half in (0, 1):
            rows.filter(F.col("msg_offset") % 2 == half).coalesce(1).write.mode("append").parquet(f"{scratch}/{name}")
            stream = stream_of(spark, f"{scratch}/{name}", MESSAGE_SCHEMA)
            finish(start_scoring(stream, PipelineModel.load(f"{scratch}/model"), f"{scratch}/{name}-out", f"{scratch}/{name}-ck"))
    one, other = (spark.read.parquet(f"{scratch}/{name}-out") for name in ("stored", "relabelled"))
    assert one.count() == one.select("row_key").distinct().count() == other.count() > 0
    assert one.exceptAll(other).count() == 0


def test_odd_values_get_a_score(spark, scratch):
    schema = "row_key string, event_time timestamp, price double, quantity int, is_poisoned boolean"
    rows = [("a", None, 10.0, 1, False), ("b", None, 9000.0, 900, True), ("c", None, math.inf, 2 ** 31 - 1, None),
            ("d", None, math.nan, None, None), ("e", None, None, -5, None), ("f", None, -math.inf, 0, None)]
    table = spark.createDataFrame(rows, schema)
    scores = score_transactions(table, train_message_model(table, f"{scratch}/model")).collect()
    assert all(0 <= r.score <= 1 for r in scores) and len(scores) == len(rows)
