"""The transaction message codec and the archive contract.

Messages carry one JSON object per transaction. Decoding uses Spark's own
JSON reader with a declared schema in permissive mode: a field of the wrong
type becomes NULL and marks the record corrupt while the rest of the row is
kept. Time text is parsed separately, so an unparseable time gives NULL
without marking the record corrupt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamperscope.sources.tables import TRANSACTION_FIELDS

CORRUPT = "_corrupt_record"

#: Wire format of event_time: ISO-8601 with an offset or Z; seconds and fraction are optional.
EVENT_TIME_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)$"
#: Format written by the encoder: microseconds and a numeric UTC offset.
EVENT_TIME_OUTPUT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

FIELD_NAMES = [f.name for f in TRANSACTION_FIELDS.fields]
STRING_FIELDS = ("tx_id", "user_id", "category", "attack_type")

#: Length limits of the archive table, in characters.
MAX_TEXT_LENGTH = 50
#: Rules of the archive contract, in the order they are checked.
ARCHIVE_RULES = ("malformed", "empty", "missing_tx_id", "missing_user_id",
                 "bad_event_time", "too_long")

_PARSE_SCHEMA = T.StructType(TRANSACTION_FIELDS.fields + [T.StructField(CORRUPT, T.StringType())])
_PARSE_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT,
                  "allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}

# Spark's reader takes any value for a text field, "NaN" and "Infinity" in quotes for a
# number, and ignores text after the object. MAYBE_LAX finds messages that may hold such a
# thing, even inside a string. Only for these, LITERALS puts a ~ for every string and after
# every key's colon, so that the exact patterns cannot be misled by the contents of strings.
MAYBE_LAX = (r'"(?:tx_id|user_id|event_time|category|attack_type)"\s*+:\s*+(?!"|null)'
             r'|"price"\s*+:\s*+"|\}\s*+\S')
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
LITERALS = rf"(?s)({_STRING}\s*+:)|{_STRING}"
TRAILING_TEXT = r"^\s*+\{[^{}]*+\}\s*+\S"
#: An innermost object or list that something stands before. Taking these out so many times
#: leaves the top level, so that keys inside of other values are not taken for fields.
NESTED = r"(\S)\s*+[{\[][^{}\[\]]*+[}\]]"
DEEPEST = 12


def parse_event_time(text: Column) -> Column:
    """ISO-8601 text with an offset or Z -> UTC timestamp; NULL when unparseable."""
    full = F.regexp_replace(text, r"T(\d\d:\d\d)(Z|[+-])", "T$1:00$2")
    return F.when(text.rlike(EVENT_TIME_PATTERN), full.try_cast("timestamp"))


def _mistyped(field: str) -> Column:
    """Whether the field's value is of a type that Spark's reader would convert."""
    if field == "price":
        return F.col("_shape").rlike(r'"price"\s*+:~\s*+~')
    return F.col("_shape").rlike(rf'"{field}"\s*+:~\s*+(?!~|null)')


def decode(messages: DataFrame, value: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode message text into the eight typed fields plus ``corrupt``.

    Also adds ``_not_object`` (the text is not a JSON object), used by the
    archive contract. ``keep`` names input columns to carry along.
    """
    text = F.col(value)
    parsed = F.from_json(text, _PARSE_SCHEMA, _PARSE_OPTIONS).alias("_m")
    top = F.regexp_replace(text, LITERALS, "$1~")
    for _ in range(DEEPEST):
        top = F.regexp_replace(top, NESTED, "$1 0")
    shape = F.when(text.rlike(MAYBE_LAX), top).alias("_shape")
    staged = messages.select(*keep, text.alias("_value"), parsed, shape)
    lax = F.col("_shape").isNotNull()
    surplus = lax & F.col("_shape").rlike(TRAILING_TEXT)
    wrong = {f: lax & (surplus | _mistyped(f)) if f in (*STRING_FIELDS, "event_time", "price") else surplus
             for f in FIELD_NAMES}
    fields = {f: F.when(~wrong[f], F.col(f"_m.{f}")) for f in FIELD_NAMES}
    fields["event_time"] = parse_event_time(fields["event_time"])
    blank = F.coalesce(F.col("_value").rlike(r"^\s*$"), F.lit(False))
    rejected = F.col(f"_m.{CORRUPT}").isNotNull()
    corrupt = rejected | blank
    for f in FIELD_NAMES:
        corrupt = corrupt | wrong[f]
    all_null = _all_null([F.col(f"_m.{f}") for f in FIELD_NAMES])
    # Spark leaves every field NULL for text that is not a JSON object; an
    # object with only mistyped fields looks the same, so only then are the
    # top-level keys read to tell the two apart.
    unread = F.when(rejected & all_null, F.json_object_keys("_value").isNull()
                    | F.col("_value").rlike(r"^\s*\{\s*'")).otherwise(F.lit(False))
    return staged.select(*keep, *[fields[f].alias(f) for f in FIELD_NAMES],
                         F.coalesce(corrupt, F.lit(False)).alias("corrupt"),
                         F.coalesce(unread | blank | surplus, F.lit(False)).alias("_not_object"))


def _all_null(cols: list[Column]) -> Column:
    out = cols[0].isNull()
    for c in cols[1:]:
        out = out & c.isNull()
    return out


def archive_reject_reason(decoded: DataFrame, has_value: Column | None = None) -> Column:
    """First failing rule of the archive contract, or NULL when the row passes.

    Rules: 'malformed' (text that is not a JSON object), 'empty' (no value,
    or all fields NULL without corruption), 'missing_tx_id',
    'missing_user_id', 'bad_event_time', 'too_long' (a text field over 50
    characters). A mistyped price or quantity is not a failure.
    """
    all_null = _all_null([F.col(f) for f in FIELD_NAMES])
    too_long = None
    for f in STRING_FIELDS:
        c = F.coalesce(F.char_length(F.col(f)) > MAX_TEXT_LENGTH, F.lit(False))
        too_long = c if too_long is None else (too_long | c)
    empty = all_null & ~F.col("corrupt")
    if has_value is not None:
        empty = empty | ~has_value
    return (F.when(F.col("_not_object"), F.lit("malformed"))
            .when(empty, F.lit("empty"))
            .when(F.col("tx_id").isNull(), F.lit("missing_tx_id"))
            .when(F.col("user_id").isNull(), F.lit("missing_user_id"))
            .when(F.col("event_time").isNull(), F.lit("bad_event_time"))
            .when(too_long, F.lit("too_long")))


def encode(tx: DataFrame, keep: tuple[str, ...] = ("row_key",)) -> DataFrame:
    """One JSON object per row with all eight keys, explicit nulls and
    microsecond UTC time (the session time zone must be UTC)."""
    body = F.struct(
        "tx_id", "user_id",
        F.date_format("event_time", EVENT_TIME_OUTPUT).alias("event_time"),
        "price", "quantity", "category", "is_poisoned", "attack_type")
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # Spark puts NaN and infinite numbers in quotes, which would make them text.
    special = F.isnan("price") | (F.abs("price") == float("inf"))
    text = F.when(special, F.regexp_replace(text, '"price":"([^"]*)"', '"price":$1')).otherwise(text)
    return tx.select(*keep, text.alias("value"))


def source_key(partition: str = "topic_partition", offset: str = "msg_offset") -> Column:
    """Storage key from source coordinates: '<partition>-<offset>'."""
    return F.concat_ws("-", F.col(partition).cast("string"), F.col(offset).cast("string"))


def stamp_ingest(decoded: DataFrame, ingested_at: Column | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Add row_key from source coordinates and an ingest time (default: now).

    Flags keep their decoded values: an explicit or missing NULL stays NULL.
    """
    stamp = ingested_at if ingested_at is not None else F.current_timestamp()
    return decoded.select(source_key().alias("row_key"), *FIELD_NAMES,
                          stamp.cast("timestamp").alias("ingested_at"), *keep)
