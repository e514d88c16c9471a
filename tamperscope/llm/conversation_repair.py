"""Repair the order of speakers in conversations by generalised LR parsing.

A conversation should read: an optional system turn, then pairs of a user and an
assistant turn. Turns that break this are deleted, get another role, or are completed by
inserted empty turns, at the lowest total cost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from tamperscope.llm.components import stored
from tamperscope.operators.joins import sized_for_broadcast

#: Tops of the parse stack: nothing read, a system turn, an open user turn, whole pairs.
START, SYSTEM, USER, PAIRS = range(4)
#: (top, role) -> next top. An assistant turn completes a pair, which is reduced at once.
SHIFT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (PAIRS, "u"): USER, (USER, "a"): PAIRS}
ACCEPTED = (START, PAIRS)
REROLE, DELETE, INSERT, UNFINISHED = 1, 2, 5, 5
#: Steps: keep, delete, give the role user or assistant, insert a user or assistant turn.
AUDIT_LETTERS = str.maketrans("uaUA", "RRII")
#: Conversations with more turns are split into parts of this many turn numbers.
PART_BITS = 10
SPACE = " \t\n\x0b\x0c\r"


def _insertions(top: int) -> list[tuple[int, str]]:
    """Tops that up to two inserted turns lead to, with the steps taken."""
    found = [(top, "")]
    for now, steps in found:
        if len(steps) < 2:
            found += [(SHIFT[now, role], steps + role.upper()) for role in "ua" if (now, role) in SHIFT]
    return found


@lru_cache(maxsize=None)
def _moves(top: int, role: str, fault: str) -> list[tuple[int, int, str, str]]:
    """What one turn can do to a stack top: next top, cost, audit letters and steps."""
    best: dict[int, tuple[int, str, str]] = {}
    for now, inserted in _insertions(top):
        options = [(now, DELETE, "D")]
        if fault not in "bd":
            extra = UNFINISHED if fault == "t" else 0
            if (now, role) in SHIFT:
                options.append((SHIFT[now, role], extra, "K"))
            options += [(SHIFT[now, new], REROLE + extra, new) for new in "ua" if (now, new) in SHIFT]
        for after, cost, step in options:
            steps = inserted + step
            offer = cost + INSERT * len(inserted), steps.translate(AUDIT_LETTERS), steps
            best[after] = min(offer, best.get(after, offer))
    return [(after, *offer) for after, offer in best.items()]


def parse(roles: str, faults: str) -> tuple[int, list[str]]:
    """Lowest cost of a repair, and its steps for every turn (the last may add turns after it).

    ``roles`` has the first letter of every turn's role, ``faults`` b (blank), d
    (duplicate), t (unfinished) or a dot. The graph-structured stack has one node for each
    turn and top; stacks with equal tops are merged and the one with the least (cost,
    audit) stays. Audits are compared by the rank of what they have in common with others
    so far, so the work grows with the number of turns only.
    """
    tops = {START: (0, 0)}
    links: list[dict[int, tuple[int, str]]] = []
    for role, fault in zip(roles, faults):
        offers: dict[int, tuple[int, int, str, int, str]] = {}
        for top, (cost, rank) in tops.items():
            for after, extra, letters, steps in _moves(top, role, fault):
                offer = cost + extra, rank, letters, top, steps
                if after not in offers or offer < offers[after]:
                    offers[after] = offer
        ranks = {key: i for i, key in enumerate(sorted({offer[1:3] for offer in offers.values()}))}
        tops = {top: (offer[0], ranks[offer[1:3]]) for top, offer in offers.items()}
        links.append({top: offer[3:] for top, offer in offers.items()})
    cost, _, _, top, ending = min(
        (cost + INSERT * len(steps), rank, len(steps), top, steps)
        for top, (cost, rank) in tops.items() for after, steps in _insertions(top) if after in ACCEPTED)
    found = []
    for link in reversed(links):
        top, steps = link[top]
        found.append(steps)
    found.reverse()
    if ending:
        found[-1] += ending
    return cost, found


@lru_cache(maxsize=200_000)
def _short(roles: str, faults: str) -> tuple[int, str]:
    cost, steps = parse(roles, faults)
    return cost, " ".join(steps)


@F.pandas_udf(StructType([StructField("cost", LongType()), StructField("steps", ArrayType(StringType()))]))
def _parsed(roles: pd.Series, faults: pd.Series) -> pd.DataFrame:
    """Both hold one string for every part of a conversation; so do the steps, turns apart by spaces."""
    rows = []
    for some, other in zip(roles, faults):
        if len(some) == 1 and len(some[0]) <= 16:
            cost, steps = _short(some[0], other[0])
            rows.append((cost, [steps]))
        else:
            cost, turns = parse("".join(some), "".join(other))
            parts, at = [], 0
            for part in some:
                parts.append(" ".join(turns[at:at + len(part)]))
                at += len(part)
            rows.append((cost, parts))
    return pd.DataFrame(rows, columns=["cost", "steps"])


def _marked(turns: DataFrame) -> DataFrame:
    """The needed columns, with every turn's role letter and its own fault."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    solid = F.rtrim("text", F.lit(SPACE))
    return turns.select("conv_id", F.col("turn").cast("bigint"), role.alias("role"), text.alias("text")).select(
        "conv_id", F.struct(
            "turn", "role", "text", F.left(F.concat("role", F.lit(" ")), F.lit(1)).alias("letter"),
            F.when(solid == "", "b").when(F.right(solid, F.lit(1)).isin(".", "!", "?"), ".").otherwise("t").alias("fault"),
        ).alias("row"))


def _key(row: Column) -> Column:
    return F.struct(row["role"], row["text"])


def _digest(row: Column) -> Column:
    return F.sha2(F.concat_ws(":", F.char_length(row["role"]).cast("string"), row["role"], row["text"]), 256)


def _part(seen: Column | None = None) -> list[Column]:
    """Role letters and faults of sorted ``rows``; ``seen`` has digests of earlier parts' turns."""
    def fault(row: Column, i: Column) -> Column:
        old = F.array_position(F.transform("rows", _key), _key(row)) <= i
        if seen is not None:
            old = old | F.coalesce(F.array_contains(seen, _digest(row)), F.lit(False))
        return F.when(row["fault"] == "b", "b").when(old, "d").otherwise(row["fault"])
    return [F.array_join("rows.letter", "").alias("roles"), F.array_join(F.transform("rows", fault), "").alias("faults"),
            F.array_min("rows.turn").alias("low"), F.array_max("rows.turn").alias("high"),
            F.size(F.array_distinct(F.array_compact("rows.turn"))).alias("numbers")]


def _report() -> list[Column]:
    """Counts, cost and audit from the parts' ``roles``, ``faults`` and the parser's answer."""
    roles, faults = F.array_join("roles", ""), F.array_join("faults", "")
    gaps = F.try_add(F.try_subtract("high", "low"), 1 - F.col("numbers"))
    counts = [F.char_length(F.regexp_replace(faults, f"[^{letter}]", "")).cast("bigint").alias(name)
              for letter, name in (("b", "blank"), ("d", "duplicate"), ("t", "truncated"))]
    good = F.regexp_count(roles, F.lit("(?=su|ua|au)"))
    return [F.when(F.col("low").isNull(), 0).otherwise(gaps).alias("gaps"), *counts,
            (F.char_length(roles) - 1 - good).cast("bigint").alias("illegal"), F.col("parsed.cost").alias("cost"),
            F.translate(F.array_join("parsed.steps", ""), "uaUA ", "RRII").alias("audit")]


def _repaired(rows: str, steps: Column) -> Column:
    """The turns that ``steps`` make of sorted rows."""
    def turns(some: Column, i: Column) -> Column:
        row = F.element_at(rows, i + 1)
        return F.transform(F.filter(F.split(some, ""), lambda step: ~step.isin("D", "")), lambda step: F.struct(
            F.when(step == "K", row["role"]).when(F.lower(step) == "u", "user").otherwise("assistant").alias("role"),
            F.when(step.isin("U", "A"), "").otherwise(row["text"]).alias("text")))
    return F.flatten(F.transform(F.split(steps, " "), turns))


def _whole(marked: DataFrame) -> DataFrame:
    """Conversations that fit one row."""
    rows = marked.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("rows"))
    return (rows.select("conv_id", "rows", *_part())
            .withColumns({"roles": F.array("roles"), "faults": F.array("faults")})
            .withColumn("parsed", _parsed("roles", "faults"))
            .select("conv_id", F.lit(False).alias("split"), F.lit(0).cast("bigint").alias("part"), *_report(),
                    _repaired("rows", F.col("parsed.steps")[0]).alias("turns")))


def _in_parts(marked: DataFrame) -> DataFrame:
    """Long conversations: only letters and steps of a whole one are brought together."""
    part = F.coalesce(F.shiftright("row.turn", PART_BITS), F.lit(-2 ** 62))
    parts = stored(marked.groupBy("conv_id", part.alias("part")).agg(F.sort_array(F.collect_list("row")).alias("rows")),
                   "conversation-parts")
    digests = parts.select("conv_id", "part", F.explode(F.array_distinct(F.transform("rows", _digest))).alias("digest"))
    firsts = digests.groupBy("conv_id", "digest").agg(F.min("part").alias("first"))
    seen = (digests.alias("d").join(firsts.alias("f"), F.col("d.conv_id").eqNullSafe(F.col("f.conv_id"))
                                    & (F.col("d.digest") == F.col("f.digest")) & (F.col("part") > F.col("first")))
            .groupBy(F.col("d.conv_id").alias("of"), F.col("part").alias("at")).agg(F.collect_set("d.digest").alias("seen")))
    short = parts.join(seen, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("at")), "left").select(
        "conv_id", "part", *_part(F.col("seen")))
    all_parts = F.sort_array(F.collect_list(F.struct("part", "roles", "faults")))
    reports = (short.groupBy("conv_id").agg(
        all_parts.alias("all"), F.min("low").alias("low"), F.max("high").alias("high"), F.sum("numbers").alias("numbers"))
        .select("*", F.col("all.roles").alias("roles"), F.col("all.faults").alias("faults"))
        .withColumn("parsed", _parsed("roles", "faults"))
        .select("conv_id", F.col("all.part").alias("parts"), "parsed.steps", F.struct(*_report()).alias("report")))
    steps = reports.select(F.col("conv_id").alias("of"), F.posexplode(F.arrays_zip("parts", "steps")).alias("at", "step"),
                           F.when(F.col("at") == 0, F.col("report")).alias("report"))
    return (parts.join(steps, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("step.parts")))
            .select("conv_id", F.lit(True).alias("split"), F.col("at").cast("bigint").alias("part"), "report.*",
                    _repaired("rows", F.col("step.steps")).alias("turns")))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation, or per part of a long one, with its repaired turns.

    ``turns`` has conv_id, turn, role and text; other columns are ignored. The result has
    conv_id, split, part, gaps (missing turn numbers), blank, duplicate, truncated (faulty
    turns, each counted once), illegal (neighbours whose roles don't follow each other),
    cost, audit (K, R, D and I for turns kept, reroled, deleted and inserted) and turns
    (role, text). Blank and repeated turns are always deleted; a truncated turn, one that
    doesn't end with a full stop, exclamation or question mark, may be kept at a cost.

    A conversation of more than 2**PART_BITS turns has split = true and several parts in
    order; only the first one has the counts, the cost and the audit. Turns are read by
    number, those without one first, then by role and text, so repeated rows are next to
    each other. Null texts are blank and null roles unknown; rows without a conv_id form
    one conversation. An empty table gives no rows. Very long texts are never cut.
    """
    marked = _marked(turns)
    sizes = marked.groupBy("conv_id").agg(F.count("*").alias("n")).filter(F.col("n") > 2 ** PART_BITS)
    long = sized_for_broadcast(sizes.select(F.col("conv_id").alias("long")))
    if long.isEmpty():
        return _whole(marked)
    same = F.col("conv_id").eqNullSafe(F.col("long"))
    return _whole(marked.join(long, same, "left_anti")).unionByName(_in_parts(marked.join(long, same, "left_semi")))


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the lines of each run of equal conv_id."""
    def row(conv_id: int | None, found: str) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([conv_id], pa.int64()), pa.array([found])], names=["of", "digest"])
    open_id, state, empty = None, None, True
    for batch in batches:
        for conv_id, lines in zip(batch["conv_id"].to_pylist(), batch["lines"]):
            if state is None or conv_id != open_id:
                if state is not None:
                    yield row(open_id, state.hexdigest())
                open_id, state, empty = conv_id, hashlib.sha256(), True
            if lines.is_valid:
                state.update((b"" if empty else b"\n") + lines.as_py().encode())
                empty = False
    if state is not None:
        yield row(open_id, state.hexdigest())


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: the counts, cost and audit of its repair, and a digest of
    the repaired ``role:text`` lines. Long conversations are hashed part after part."""
    found = repair_conversations(turns)
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit(":"), t["text"])), "\n")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    whole = found.filter("not split").select("conv_id", *counts, F.sha2(lines, 256).alias("repaired_sha256"))
    parts = found.filter("split")
    digests = (parts.select(F.col("conv_id").cast("bigint"), "part", F.when(F.size("turns") > 0, lines).alias("lines"))
               .repartition("conv_id").sortWithinPartitions("conv_id", "part").select("conv_id", "lines")
               .mapInArrow(_hashed, "of bigint, digest string"))
    return whole.unionByName(parts.filter("part = 0").select("conv_id", *counts).join(
        digests, F.col("conv_id").eqNullSafe(F.col("of"))).select("conv_id", *counts, F.col("digest").alias("repaired_sha256")))
