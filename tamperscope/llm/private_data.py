"""Keyed pseudonyms for private numbers, dates and addresses in texts.

A Feistel network permutes the values of each format among themselves: the same value
gets the same pseudonym in every document, different values stay different, and the
result still has the format of the original. Built-in column expressions only.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamperscope.llm.quality_rules import bind

ROUNDS = 8
CARD = r"(?<![0-9])[0-9](?:[ -]?[0-9]){12,18}(?![0-9])"
PHONE = r"(?<![0-9A-Za-z])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-][0-9]{3,4}[ .-][0-9]{4}(?![0-9])"
INTERNATIONAL = r"\+[0-9](?:[ .()-]{0,2}[0-9]){7,14}(?![0-9])"
SOCIAL = r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"
ADDRESS = r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?![0-9]|\.[0-9])"
ISO_DATE = r"(?<![0-9-])(?:19|20)[0-9]{2}-[0-9]{2}-[0-9]{2}(?![0-9-])"
DAY_DATE = r"(?<![0-9./])[0-9]{2}([./])[0-9]{2}\1(?:19|20)[0-9]{2}(?![0-9./])"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}"
ACCOUNT = r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[0-9]{4}){3,7}(?: ?[0-9]{1,3})?(?![A-Za-z0-9])"
SECRET = r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])(?=[0-9]*[a-f])[0-9a-f]{32,}(?![0-9A-Za-z])"
FOUND = "|".join([EMAIL, SECRET, ACCOUNT, ISO_DATE, DAY_DATE.replace(r"([./])", r"[./]").replace(r"\1", r"[./]"),
                  ADDRESS, SOCIAL, CARD, INTERNATIONAL, PHONE])
#: Days of the years 1900 to 2099 (17 x 4297), the range in which dates are permuted.
FIRST_DAY, DAYS = "1900-01-01", (17, 4297)


def _number(value: Column, modulus: Column | int) -> Column:
    """A keyed digest's first 60 bits modulo ``modulus``."""
    return F.pmod(F.conv(F.substring(value, 1, 15), 16, 10).cast("bigint"), F.lit(modulus).cast("bigint"))


def permute(left: Column, right: Column, sizes: tuple, key: Column, label: Column | str) -> Column:
    """Permute pairs (left, right) of range(sizes[0]) x range(sizes[1]) with a keyed Feistel network.

    Each round adds a digest of one half to the other half, so every round, and with it
    the whole, can be undone by subtracting: no two values share a pseudonym.
    """
    a, b = (F.lit(size).cast("bigint") for size in sizes)
    label = F.lit(label) if isinstance(label, str) else label

    def one(state: Column, number: Column) -> Column:
        def digest(half: Column) -> Column:
            return F.sha2(F.concat_ws("|", key, label, number, half), 256)
        def moved(new_left: Column) -> Column:
            return F.struct(new_left.alias("l"), F.pmod(state["r"] + _number(digest(new_left), b), b).alias("r"))
        return bind(F.pmod(state["l"] + _number(digest(state["r"]), a), a), moved)

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("bigint")


def permute_digits(digits: Column, key: Column, label: str) -> Column:
    """Another string of as many decimal digits (2 to 36)."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half
    state = permute(F.substr(digits, F.lit(1), half), F.substr(digits, half + 1, rest),
                    (_power(half), _power(rest)), key, F.concat(F.lit(label), F.length(digits)))
    return bind(state, lambda s: F.concat(F.lpad(s["l"].cast("string"), half, "0"),
                                          F.lpad(s["r"].cast("string"), rest, "0")))


def _refill(shape: Column, characters: Column, filled: str = "[0-9]") -> Column:
    """Put ``characters`` where ``shape`` has characters of the class ``filled``."""
    chars = F.split(shape, "")
    return F.aggregate(chars, F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), lambda s, c: F.when(
        c.rlike(filled), F.struct(F.concat(s["text"], F.substr(characters, s["at"], F.lit(1))).alias("text"),
                                  (s["at"] + 1).alias("at"))
    ).otherwise(F.struct(F.concat(s["text"], c).alias("text"), s["at"].alias("at"))), lambda s: s["text"])


def check_digit(digits: Column) -> Column:
    """The Luhn digit that completes ``digits``."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda d, i: bind(
        d.cast("int") * F.when(i % 2 == 0, 2).otherwise(1), lambda v: F.when(v > 9, v - 9).otherwise(v)))
    return F.pmod(10 - F.aggregate(values, F.lit(0), lambda total, v: total + v) % 10, F.lit(10)).cast("string")


def _body(digits: Column) -> Column:
    return F.substr(digits, F.lit(1), F.length(digits) - 1)


def _card(found: Column, digits: Column, key: Column) -> Column:
    """Keep the length, the grouping and a valid check digit."""
    return bind(permute_digits(_body(digits), key, "card"),
                lambda body: _refill(found, F.concat(body, check_digit(body))))


def _valid(digits: Column) -> Column:
    return check_digit(_body(digits)) == F.right(digits, F.lit(1))


def _card_beside_numbers(found: Column, key: Column) -> Column:
    """Hide the longest run of whole digit groups that is a card number; the other groups stay."""
    def hidden(groups: Column) -> Column:
        def joined(first: Column, count: Column) -> Column:
            return F.array_join(F.slice(groups, first, count), "")

        def run(first: Column, count: Column) -> Column:
            return bind(joined(first, count), lambda card: F.struct(
                F.regexp_replace(card, "[^0-9]", "").alias("digits"), card.alias("card"),
                joined(F.lit(1), first - 1).alias("before"), joined(first + count, F.size(groups)).alias("after")))

        runs = F.flatten(F.transform(F.sequence(F.lit(1), F.size(groups)), lambda first: F.transform(
            F.sequence(F.lit(1), F.size(groups) - first + 1), lambda count: run(first, count))))
        cards = F.filter(runs, lambda r: F.when(F.length(r["digits"]) >= 13, _valid(r["digits"])).otherwise(False))
        longest = F.array_max(F.transform(cards, lambda r: F.struct(F.length(r["digits"]).alias("size"), r.alias("run"))))
        return bind(longest["run"], lambda r: F.when(r.isNull(), found).otherwise(
            F.concat(r["before"], _card(r["card"], r["digits"], key), r["after"])))
    return bind(F.regexp_extract_all(found, F.lit("([0-9]+[ -]?)"), F.lit(1)), hidden)


def _address(found: Column, key: Column) -> Column:
    part = F.transform(F.split(found, r"\."), lambda p: p.cast("int"))
    return bind(part, lambda p: bind(
        permute(p[0] * 256 + p[1], p[2] * 256 + p[3], (65536, 65536), key, "address"),
        lambda s: F.concat_ws(".", F.floor(s["l"] / 256), s["l"] % 256, F.floor(s["r"] / 256), s["r"] % 256)))


def _date(found: Column, day: Column, pattern: str | Column, key: Column) -> Column:
    index = F.datediff(day, F.lit(FIRST_DAY).cast("date"))
    moved = permute(F.floor(index / DAYS[1]), index % DAYS[1], DAYS, key, "date")
    return bind(moved, lambda s: F.date_format(
        F.date_add(F.lit(FIRST_DAY).cast("date"), (s["l"] * DAYS[1] + s["r"]).cast("int")), pattern))


def _hidden_text(found: Column, key: Column, label: str, alphabet: str) -> Column:
    """As many characters of a keyed digest of the whole value, for names and secrets."""
    digest = F.sha2(F.concat_ws("|", key, F.lit(label), found), 512)
    stretched = F.repeat(digest, (F.length(found) / 128 + 1).cast("int"))
    return F.substr(F.translate(stretched, "0123456789abcdef", alphabet), F.lit(1), F.length(found))


def pseudonym(found: Column, key: Column) -> Column:
    """The pseudonym of one match of FOUND, or the match itself where validation fails."""
    def whole(pattern: str) -> Column:
        return found.rlike(f"^(?:{pattern})$")

    def chosen(digits: Column) -> Column:
        iso = F.try_to_timestamp(found, F.lit("yyyy-MM-dd")).cast("date")
        dotted = F.try_to_timestamp(F.translate(found, "/", "."), F.lit("dd.MM.yyyy")).cast("date")
        octets = F.exists(F.split(found, r"\."), lambda p: p.cast("int") > 255)
        local, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
        return (F.when(whole(EMAIL), F.concat(
                    _hidden_text(local, F.concat_ws("|", key, domain), "mail", "abcdefghijkmnpqr"), F.lit("@"), domain))
                .when(whole(SECRET), _hidden_text(found, key, "secret", "0123456789abcdef"))
                .when(whole(ACCOUNT), _refill(found, permute_digits(digits, key, "account")))
                .when(whole(ISO_DATE), F.coalesce(_date(found, iso, "yyyy-MM-dd", key), found))
                .when(whole(DAY_DATE), F.coalesce(bind(
                    _date(found, dotted, "dd.MM.yyyy", key),
                    lambda d: F.when(found.contains("/"), F.translate(d, ".", "/")).otherwise(d)), found))
                .when(whole(ADDRESS), F.when(octets, found).otherwise(_address(found, key)))
                .when(whole(SOCIAL), _refill(found, permute_digits(digits, key, "social")))
                .when(whole(CARD), F.when(_valid(digits), _card(found, digits, key))
                      .otherwise(_card_beside_numbers(found, key)))
                .when(whole(INTERNATIONAL) | whole(PHONE), _refill(found, permute_digits(digits, key, "phone")))
                .otherwise(found))
    return bind(F.regexp_replace(found, "[^0-9]", ""), chosen)


def pseudonymised(text: Column, key: Column) -> Column:
    """``text`` with every validated match replaced by its pseudonym."""
    found = F.regexp_extract_all(text, F.lit(f"({FOUND})"), F.lit(1))
    joined = F.zip_with(F.split(text, FOUND, -1), found, lambda between, match: F.concat(
        between, F.when(match.isNull(), "").otherwise(pseudonym(match, key))))
    return F.when(text.rlike("[0-9@]") & text.rlike(FOUND), F.array_join(joined, "")).otherwise(text)


def hide_private_data(docs: DataFrame, key: str | None = None, columns: tuple[str, ...] = ("text",)) -> DataFrame:
    """``docs`` with pseudonyms for private data in ``columns``; all rows and columns stay.

    Covers card numbers with a valid check digit, phone and social security numbers,
    bank accounts, IPv4 addresses, dates of 1900 to 2099, the names in mail addresses,
    and hexadecimal secrets of 32 digits or more. Numbers that fail their validation stay
    as they are. Null and empty texts stay null and empty. Keep ``key`` secret and use
    the same one wherever values must stay linked; without one, a new key is drawn.
    """
    key = key or secrets.token_hex(16)
    return reduce(lambda df, name: df.withColumn(name, pseudonymised(F.col(name), F.lit(key))), columns, docs)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its private data replaced, under a key made for this run."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return hide_private_data(docs).select("doc_id", "text")
