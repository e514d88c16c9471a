"""Only the top level of a message counts. The messages are made up for the test."""

import pytest

from tamperscope.sources.messages import archive_reject_reason, decode

GOOD = ('"tx_id": "00000001", "user_id": "User_1", "event_time": "2025-03-03T00:00:00Z", "price": 5.5, "quantity": 2, '
        '"category": "books", "is_poisoned": false, "attack_type": null')


@pytest.mark.parametrize("text, reason", [
    ('{"meta": {"tx_id": 5}, ' + GOOD + "}", None),
    ("{" + GOOD + ', "meta": {"price": "x", "more": [{"user_id": 1}, [2]]}}', None),
    ('{"a": ' + '{"tx_id": 1, "b": ' * 9 + "0" + "}" * 9 + ", " + GOOD + "}", None),
    ('{"note": "{\\"tx_id\\": 5}", ' + GOOD + "}", None),
    ('{"meta": {"tx_id": "x"}, ' + GOOD.replace('"00000001"', "1") + "}", "missing_tx_id"),
    ('{"meta": {"a": 1}, ' + GOOD + "} x", "malformed"),
    ('{"meta": {"a": 1}, ' + GOOD + '} {"tx_id": "2"}', "malformed"),
    ("{" + GOOD + ', "meta": {}}', None),
    ("{" + GOOD + ', "meta": {}}}', "malformed")])
def test_keys_inside_other_values_are_no_fields(spark, text, reason):
    decoded = decode(spark.createDataFrame([(text,)], "value string"))
    row = decoded.withColumn("reason", archive_reject_reason(decoded)).first()
    assert row.reason == reason
    if reason is None:
        assert (row.tx_id, row.user_id, row.price, row.quantity, row.corrupt) == ("00000001", "User_1", 5.5, 2, False)
