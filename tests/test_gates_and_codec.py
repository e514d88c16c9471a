"""Repairs, gates and the JSON message codec on built rows."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from tamperscope.operators import gates as G
from tamperscope.sources import messages as M

SCHEMA = ("row_key long, tx_id string, user_id string, event_time timestamp, price double, "
          "quantity int, category string, is_poisoned boolean, attack_type string")
T0 = dt.datetime(2025, 3, 3, 12, 0, 0, 123456)


def tx(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_repairs_and_gates(spark):
    rows = [
        (1, "a", "u", T0, -3.0, -2, "books", False, None),
        (2, "b", "u", T0, 0.0, 0, "books", False, None),
        (3, "c", "u", T0, 5000.0, 1, "books", False, None),
        (4, "d", "u", T0, 5000.01, 1, "books", False, None),
        (5, "e", "u", T0, None, None, "books", False, None),
        (6, "f", "u", T0, 10.0, 1, "Books", False, None),
        (7, "g", "u", T0, 10.0, 1, None, False, None),
        (8, "h", "u", T0, 6000.0, 1, "toys", False, None),
        (9, "i", "u", T0, float("nan"), 1, " grocery", False, None),
    ]
    out = {r["row_key"]: r for r in G.repaired_and_gated(tx(spark, rows)).collect()}
    assert out[1]["price"] == 0.01 and out[1]["quantity"] == 1
    assert out[2]["price"] == 0.0 and out[2]["quantity"] == 1
    assert out[3]["accepted"] and out[4]["reject_reason"] == "price"
    assert out[5]["accepted"] and out[5]["price"] is None and out[5]["quantity"] is None
    assert out[6]["reject_reason"] == "category" and out[7]["reject_reason"] == "category"
    assert out[8]["reject_reason"] == "price"
    assert out[9]["price"] is None and out[9]["reject_reason"] == "category"
    totals = {r["outcome"]: r["records"] for r in G.gate_totals(G.repaired_and_gated(tx(spark, rows))).collect()}
    assert totals == {"accepted": 4, "price": 2, "category": 3}


def test_gate_totals_keep_empty_outcomes(spark):
    rows = [(1, "a", "u", T0, 1.0, 1, "books", False, None)]
    totals = {r["outcome"]: r["records"] for r in G.gate_totals(G.repaired_and_gated(tx(spark, rows))).collect()}
    assert totals == {"accepted": 1, "price": 0, "category": 0}


def decode_one(spark, value):
    df = spark.createDataFrame([(value,)], "value string")
    decoded = M.decode(df)
    return decoded.withColumn("reason", M.archive_reject_reason(decoded)).first()


def test_decoding_cases(spark):
    bad = decode_one(spark, "not json")
    assert bad["corrupt"] and bad["tx_id"] is None and bad["reason"] == "malformed"
    for empty in (None, "{}"):
        row = decode_one(spark, empty)
        assert row["corrupt"] is False and row["reason"] == "empty"
    mistyped = decode_one(spark, '{"tx_id": "1", "user_id": "u", "event_time": "2024-01-01T00:00:00Z", '
                                 '"price": "abc", "quantity": 2.5}')
    assert mistyped["corrupt"] and mistyped["price"] is None and mistyped["quantity"] is None
    assert mistyped["reason"] is None
    big = decode_one(spark, '{"quantity": 3000000000}')
    assert big["corrupt"] and big["quantity"] is None
    nan = decode_one(spark, '{"price": NaN}')
    assert math.isnan(nan["price"]) and not nan["corrupt"]
    shifted = decode_one(spark, '{"tx_id": "1", "user_id": "u", "event_time": "2024-01-01T02:00:00.123456+02:00", '
                                '"extra": "ignored"}')
    assert shifted["event_time"] == dt.datetime(2024, 1, 1, 0, 0, 0, 123456) and not shifted["corrupt"]
    bad_time = decode_one(spark, '{"tx_id": "1", "user_id": "u", "event_time": "x"}')
    assert bad_time["event_time"] is None and not bad_time["corrupt"]
    assert bad_time["reason"] == "bad_event_time"
    long_user = decode_one(spark, json.dumps({"tx_id": "1", "user_id": "u" * 51,
                                              "event_time": "2024-01-01T00:00:00Z"}))
    assert long_user["reason"] == "too_long"
    array = decode_one(spark, "[1, 2, 3]")
    assert array["reason"] == "malformed"


def test_encode_then_decode_gives_the_row_back(spark):
    rows = [
        (1, "7", "User_1", T0, 12.5, 3, "books", False, None),
        (2, "8", "Usér \"quoted\"\n", T0, None, None, None, None, "gradual_drift"),
        (3, "9", "u", T0, float("nan"), -4, "", True, "label_flipping"),
    ]
    df = tx(spark, rows)
    encoded = M.encode(df)
    for r in encoded.collect():
        obj = json.loads(r["value"])
        assert sorted(obj) == sorted(M.FIELD_NAMES)
        assert obj["event_time"] == "2025-03-03T12:00:00.123456+00:00"
    decoded = M.decode(encoded, keep=("row_key",)).drop("_not_object")
    back = {r["row_key"]: r for r in decoded.collect()}
    for row in rows:
        got = back[row[0]]
        assert got["corrupt"] is False
        for name, want in zip(M.FIELD_NAMES, row[1:]):
            have = got[name]
            if isinstance(want, float) and math.isnan(want):
                assert math.isnan(have)
            else:
                assert have == want, (name, have, want)


def test_stamp_ingest_keeps_null_flags(spark):
    df = spark.createDataFrame([(3, 1099511627790, '{"tx_id": "1", "is_poisoned": null}')],
                               "topic_partition int, msg_offset long, value string")
    decoded = M.decode(df, keep=("topic_partition", "msg_offset"))
    stamped = M.stamp_ingest(decoded, F.lit(dt.datetime(2025, 3, 31))).first()
    assert stamped["row_key"] == "3-1099511627790" and stamped["is_poisoned"] is None


def test_contract_and_quarantine_report_count_each_message_once(spark, scratch):
    from tamperscope.plans import messages as PM
    from tamperscope.sources.tables import MESSAGE_SCHEMA

    ok = json.dumps({"tx_id": "1", "user_id": "u", "event_time": "2025-03-01T10:00:00Z"})
    day1, day2 = dt.datetime(2025, 3, 1, 23, 59, 59), dt.datetime(2025, 3, 2, 0, 0, 1)
    # (partition, offset, broker time, text); the same coordinates twice are a
    # repeated delivery of one message
    deliveries = [
        (0, 1, day1, ok),
        (0, 1, day1, ok),
        (0, 2, day1, "not json"),
        (0, 2, day1, "not json"),
        (0, 3, day1, "{}"),
        (0, 4, day2, json.dumps({"user_id": "u", "event_time": "2025-03-01T10:00:00Z"})),
        (1, 4, day2, json.dumps({"tx_id": "2", "event_time": "2025-03-01T10:00:00Z"})),
        (1, 5, day2, json.dumps({"tx_id": "3", "user_id": "u", "event_time": "yesterday"})),
        (1, 6, day2, json.dumps({"tx_id": "4", "user_id": "u",
                                 "event_time": "2025-03-01T10:00:00Z", "category": "c" * 51})),
        (1, 7, day2, None),
        (1, 8, day2, "not json"),
    ]
    spark.createDataFrame([(o, p, t, v) for p, o, t, v in deliveries], MESSAGE_SCHEMA).write.parquet(
        f"{scratch}/tx_messages.parquet")

    reasons = {(r["topic_partition"], r["msg_offset"]): r["reject_reason"]
               for r in PM.check_archive_contract(spark, scratch).collect()}
    assert PM.check_archive_contract(spark, scratch).count() == len(reasons) == 9
    assert reasons == {(0, 1): None, (0, 2): "malformed", (0, 3): "empty", (0, 4): "missing_tx_id",
                       (1, 4): "missing_user_id", (1, 5): "bad_event_time", (1, 6): "too_long",
                       (1, 7): "empty", (1, 8): "malformed"}

    report = {(r["day"].isoformat(), r["reason"]): r["messages"]
              for r in PM.quarantine_report(spark, scratch).collect()}
    assert report == {("2025-03-01", "malformed"): 1, ("2025-03-01", "empty"): 1,
                      ("2025-03-02", "missing_tx_id"): 1, ("2025-03-02", "missing_user_id"): 1,
                      ("2025-03-02", "bad_event_time"): 1, ("2025-03-02", "too_long"): 1,
                      ("2025-03-02", "empty"): 1, ("2025-03-02", "malformed"): 1}


def test_decoding_takes_no_value_of_another_type(spark):
    # Made-up malformed messages.
    for text in ("", "  ", '{"tx_id": "a"} x', '{"tx_id": "a{"} {"tx_id": "b"}', "{'tx_id': 'a'}", "[1]"):
        row = decode_one(spark, text)
        assert row["corrupt"] and row["tx_id"] is None and row["reason"] == "malformed", text
    row = decode_one(spark, '{"tx_id": 12, "user_id": "u", "price": "NaN", "category": {"a": 1}, "event_time": 5, "quantity": 2}')
    assert row["corrupt"] and row["user_id"] == "u" and row["quantity"] == 2 and row["reason"] == "missing_tx_id"
    assert [row[f] for f in ("tx_id", "price", "category", "event_time")] == [None] * 4
    row = decode_one(spark, r'{"tx_id": "a} \\"user_id\\": 5", "user_id": null, "price": NaN, "category": "\\"price\\": \\"x"}'.replace("\\\\", "\\"))
    assert not row["corrupt"] and row["tx_id"] == 'a} "user_id": 5' and math.isnan(row["price"])


def test_event_times_in_all_iso_forms(spark):
    forms = {"2025-03-03T12:30Z": 0, "2025-03-03T14:30:00+02": 0, "2025-03-03T12:30:00.123456789Z": 123456,
             "2025-03-03T07:00:00.5-05:30": 500000, "2025-03-03T12:30:00": None, "2025-02-30T12:30:00Z": None, "2025-03-03": None}
    rows = spark.createDataFrame([(f,) for f in forms], "t string")
    found = {r.t: r.m for r in rows.select("t", F.unix_micros(M.parse_event_time(F.col("t"))).alias("m")).collect()}
    noon = int(dt.datetime(2025, 3, 3, 12, 30, tzinfo=dt.timezone.utc).timestamp()) * 1_000_000
    assert found == {f: None if extra is None else noon + extra for f, extra in forms.items()}
