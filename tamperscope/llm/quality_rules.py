"""Quality rules: fixed limits and a decision list learned from labelled documents.

Everything that touches texts is a built-in column expression.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
#: Per-document shares that the learned conditions test.
FEATURES = ["symbol_share", "pipe_share", "shout_share", "capital_share", "digit_share",
            "repeat_share", "dup_line_share", "word_length"]
#: Labelled documents that the decision list is fitted on, at most.
FIT_ROWS = 20_000

Rule = list[tuple[str, str, float]]


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(text, WORD_GAP), "")


def repeated_words(words: Column) -> Column:
    """How many words lie in windows of 8 words that occur twice or more in the text."""
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return bind(placed, lambda p: bind(
            F.array_sort(F.transform(F.filter(
                p, lambda x, k: (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"])),
                lambda x: x["i"])),
            lambda at: F.aggregate(F.transform(at, lambda i, k: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(REPEAT_WINDOW)))),
                F.lit(0), lambda total, n: total + n)))

    def judged(hashes: Column, reach: int) -> Column:
        """Hash pairs of neighbouring windows into windows twice as long, then count."""
        if reach < REPEAT_WINDOW:
            ahead = F.slice(hashes, reach + 1, F.greatest(F.size(hashes) - reach, F.lit(0)))
            twice = F.transform(ahead, lambda later, i: F.xxhash64(F.get(hashes, i), later))
            return bind(twice, lambda longer: judged(longer, 2 * reach))
        return F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), covered(hashes)).otherwise(0)

    return F.when(F.size(words) > REPEAT_WINDOW, bind(
        F.transform(words, lambda word: F.xxhash64(word)), lambda hashes: judged(hashes, 1))).otherwise(0)


def repeated_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found)))


def _count(text: Column, characters: str) -> Column:
    if len(characters) == 1:
        return F.char_length(text) - F.char_length(F.replace(text, F.lit(characters), F.lit("")))
    return F.size(F.split(text, f"[{characters}]")) - 1


def text_statistics(text: Column) -> Column:
    """A struct of the counts that both the fixed and the learned rules use.

    Put it into a row with ``explode(array(...))``: the optimizer does not move or copy
    an expression out of there, so each text is read once.
    """
    return bind(F.coalesce(text, F.lit("")), lambda t: bind(words_of(t), lambda words: F.struct(
        F.size(words).cast("bigint").alias("n_words"),
        F.char_length(F.array_join(words, "")).cast("bigint").alias("word_chars"),
        _count(t, SYMBOLS).cast("bigint").alias("n_symbols"),
        repeated_lines(t).cast("bigint").alias("n_dup_lines"),
        repeated_words(words).cast("bigint").alias("n_repeat_words"),
        _count(t, "|").alias("pipes"), _count(t, "!").alias("shouts"),
        _count(t, "0-9").alias("digits"),
        _count(t, "A-Z").alias("capitals"),
        (F.size(F.split(t, "\n"))).alias("lines"))))


def _features(s: Column) -> list[Column]:
    words, chars = F.greatest(s["n_words"], F.lit(1)), F.greatest(s["word_chars"], F.lit(1))
    shares = [s["n_symbols"] / words, s["pipes"] / words, s["shouts"] / words, s["capitals"] / chars,
              s["digits"] / chars, s["n_repeat_words"] / words, s["n_dup_lines"] / s["lines"], chars / words]
    return [F.round(share, 3).alias(name) for share, name in zip(shares, FEATURES)]


def base_failed(s: Column) -> Column:
    return (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])


def learn_rules(rows: list[tuple], precision: float = 0.95, max_rules: int = 8) -> list[Rule]:
    """An ordered decision list that finds low-quality rows, by sequential covering.

    ``rows`` holds tuples (feature values..., bad count, good count). Two thirds of them
    grow a rule: the threshold condition with the largest information gain is added
    until no good row is covered. The rest prune it: final conditions go while that does
    not lower (bad - good) / (bad + good). A rule stays if it is right for ``precision`` of what it
    covers; its rows are then removed and the next rule is grown.
    """
    from math import log2

    def totals(of: list[tuple]) -> tuple[int, int]:
        return sum(r[-2] for r in of), sum(r[-1] for r in of)

    def covered(of: list[tuple], rule: Rule) -> list[tuple]:
        tests = [(FEATURES.index(f), side, at) for f, side, at in rule]
        return [r for r in of if all((r[k] >= at) if side == ">=" else (r[k] < at) for k, side, at in tests)]

    def worth(of: list[tuple], rule: Rule) -> float:
        bad, good = totals(covered(of, rule))
        return (bad - good) / (bad + good) if bad + good else -1.0

    rows = sorted(rows)
    rules: list[Rule] = []
    while len(rules) < max_rules:
        grow, prune = [r for i, r in enumerate(rows) if i % 3], rows[::3]
        rule: Rule = []
        inside = grow
        while len(rule) < 4:
            bad, good = totals(inside)
            if not bad or not good:
                break
            best = (0.0, None)
            for k, feature in enumerate(FEATURES):
                below_bad = below_good = 0
                ordered = sorted(inside, key=lambda r: r[k])
                for before, row in zip(ordered, ordered[1:]):
                    below_bad, below_good = below_bad + before[-2], below_good + before[-1]
                    if before[k] == row[k]:
                        continue
                    for side, p, n in (("<", below_bad, below_good), (">=", bad - below_bad, good - below_good)):
                        if p:
                            gain = p * (log2(p / (p + n)) - log2(bad / (bad + good)))
                            best = max(best, (gain, (feature, side, (before[k] + row[k]) / 2)), key=lambda b: b[0])
            if best[1] is None:
                break
            rule.append(best[1])
            inside = covered(inside, [best[1]])
        while len(rule) > 1 and worth(prune, rule[:-1]) >= worth(prune, rule):
            rule = rule[:-1]
        bad, good = totals(covered(rows, rule)) if rule else (0, 0)
        if bad < 3 or bad < precision * (bad + good):
            break
        rules.append(rule)
        gone = set(covered(rows, rule))
        rows = [r for r in rows if r not in gone]
    return rules


def fit_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> list[Rule]:
    """Learn the decision list from ``labels`` (doc_id, quality 0 or 1) of ``docs``.

    Uses the ``fit_rows`` labels with the smallest hash of doc_id; documents that the
    fixed limits reject anyway teach nothing and are left out. Contradicting labels of
    one document count once each. Without labels of both kinds the list is empty.
    """
    chosen = (labels.filter("doc_id is not null and quality in (0, 1)").select("doc_id", "quality").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(fit_rows))
    stats = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .select("quality", F.explode(F.array(text_statistics(F.col("text")))).alias("s")).filter(~base_failed(F.col("s")))
             .select("quality", *_features(F.col("s"))))
    counted = stats.groupBy(*FEATURES).agg(F.sum(1 - F.col("quality")).alias("bad"), F.sum("quality").alias("good"))
    return learn_rules([tuple(row) for row in counted.collect()])


def rejected_by(rules: list[Rule], features: Column) -> Column:
    """1-based number of the first rule that fires, or 0."""
    verdict = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        test = F.lit(True)
        for feature, side, at in rule:
            test &= (features[feature] >= at) if side == ">=" else (features[feature] < at)
        verdict = F.when(test, number).otherwise(verdict)
    return verdict


def _judged(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(row, s, failed, rule) for every row of ``docs``; no column name can clash."""
    rules = fit_rules(docs, labels)
    s = F.col("s")
    return (docs.select(F.struct("*").alias("row"), F.explode(F.array(text_statistics(F.col("text")))).alias("s"))
            .select("row", "s", base_failed(s).alias("failed"),
                    bind(F.struct(*_features(s)), lambda f: rejected_by(rules, f)).alias("rule")))


def judge_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: its counts, whether fixed limits reject it, and the verdict.

    A null text counts as empty and fails. ``rule`` is the number of the learned rule that
    fired (0: none). Repeated rows are judged alike; other columns are ignored.
    """
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return _judged(docs.select("doc_id", "text"), labels).select(
        "row.doc_id", *[F.col("s")[c].alias(c) for c in counts], F.col("failed").alias("base_failed"),
        (~F.col("failed") & (F.col("rule") == 0)).alias("kept"), "rule")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that the rules accept."""
    return _judged(docs, labels).filter("not failed and rule = 0").select("row.*")


def quality_rule_report(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and verdict of every document, with rules learned from ``labels``."""
    return judge_quality(spark.read.parquet(f"{folder}/documents.parquet"),
                         spark.read.parquet(f"{folder}/labels.parquet"))
