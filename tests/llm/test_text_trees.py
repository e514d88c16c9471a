"""Trees and fingerprints of made-up texts."""

import random
import re

from pyspark.sql import functions as F

from tamperscope.llm.text_trees import (
    PHRASE_END, compare_versions, edited_paragraphs, fingerprint_documents, fingerprint_string, likeness, paragraph_tree,
    text_fingerprint,
)


def _text(seed: int, lines: int) -> str:
    draw = random.Random(seed)
    return "\n".join(" ".join("".join(draw.choices("abcdefgh", k=draw.randint(2, 9))) + draw.choice(["", "", ","])
                              for _ in range(12)) + "." for _ in range(lines))


def test_edits_are_found_in_their_paragraphs(spark):
    old = _text(1, 60).split("\n")
    new = old[:7] + ["A new one."] + old[7:30] + [old[30] + " More."] + old[31:]
    row = spark.createDataFrame([("\n".join(old), "\n".join(new))], "old string, new string").select(
        edited_paragraphs(paragraph_tree(F.col("old")), paragraph_tree(F.col("new"))).alias("edits"),
        paragraph_tree(F.col("new")).alias("tree"), paragraph_tree(F.col("old")).alias("before")).first()
    paragraphs = {(i, j): sum(len(s.paragraphs) for s in row.tree[:i]) + j
                  for i, s in enumerate(row.tree) for j in range(len(s.paragraphs))}
    assert [paragraphs[tuple(edit)] for edit in row.edits] == [7, 31]
    assert len(paragraphs) == 61
    assert len({s.hash for s in row.tree} - {s.hash for s in row.before}) <= 4


def test_roots_tell_texts_apart_and_marks_what_they_share(spark):
    texts = ["", " ", "\n", "a\nb", "a b", "a\n\nb", "é", _text(2, 5), _text(2, 5) + " ", _text(2, 3000), _text(3, 3000)]
    rows = spark.createDataFrame(list(enumerate([*texts, None, ""])), "id int, text string").select(
        "id", text_fingerprint(F.col("text")).alias("fingerprint"))
    found = {r.id: r.text for r in rows.select("id", fingerprint_string(F.col("fingerprint")).alias("text")).collect()}
    assert len(set(found.values())) == len(texts) and found[0] == found[11] == found[12]
    assert max(map(len, found.values())) == 64 + 64 * 8
    pairs = rows.alias("a").join(rows.alias("b"), F.col("a.id") <= F.col("b.id")).select(
        F.col("a.id").alias("one"), F.col("b.id").alias("other"),
        likeness(F.col("a.fingerprint"), F.col("b.fingerprint")).alias("near"))
    near = {(r.one, r.other): r.near for r in pairs.collect()}
    assert all((value == 1) == (found[a] == found[b]) and 0 <= value <= 1 for (a, b), value in near.items())
    assert 0.8 < near[7, 8] < 1 and near[9, 10] < 0.1


def test_likeness_estimates_the_common_share(spark):
    """Texts of 4,000 lines of which a known share is equal."""
    one, other = _text(4, 4000).split("\n"), _text(5, 4000).split("\n")
    rows = [(i, "\n".join(one), "\n".join(one[:4000 * i // 4] + other[4000 * i // 4:])) for i in range(5)]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string, edited string")
    docs = fingerprint_documents(frame).join(frame.select("doc_id", "edited"), "doc_id")
    found = compare_versions(docs.withColumn("next_fingerprint", F.col("fingerprint"))).collect()
    assert all(abs(r.near_edited - r.doc_id / 4) < 0.2 and r.near_next == 1 for r in found)
    assert fingerprint_documents(frame.limit(0)).count() == 0


def test_phrases_end_at_lines_punctuation_and_long_words(spark):
    """Every look-behind has one length and is tried once at a place; Python's re takes no others."""
    draw = random.Random(6)
    texts = ["".join(draw.choices("ab.,! \n\té", [9, 9, 1, 1, 1, 3, 1, 1, 3], k=n)) for n in range(300)]
    rows = spark.createDataFrame([(text,) for text in texts], "text string").select("text", F.split("text", PHRASE_END).alias("phrases"))
    assert all(r.phrases == re.split(PHRASE_END, r.text) for r in rows.collect())
    # Characters outside the basic plane count as two in a word, at its start and further on.
    odd = [None, "", " ", "\n \n", *("".join(draw.choices("ab😀. \n", [6, 6, 4, 1, 4, 1], k=n)) for n in range(300))]
    found = spark.createDataFrame([(text,) for text in odd], "text string").select(
        F.split("text", PHRASE_END).alias("phrases"), F.split("text", r"\n|(?<=[.,;:!?]|\S{7}) ").alias("plain"))
    assert all(r.phrases == r.plain for r in found.collect())
