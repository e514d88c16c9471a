"""Fingerprints of texts from Merkle trees over sections, paragraphs and phrases.

A paragraph is a line. A section is a run of paragraphs; a blank line ends it, and so does
about one paragraph in eight, chosen by its hash, so that an insertion changes one section
and not all that follow. Every node is the hash of the nodes below it: equal roots mean
equal texts, and going down only where nodes differ leads to the edits. Everything here is
a column expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A paragraph ends a section when its hash starts with one of these digits or is that of "".
SECTION_ENDS = r"^[08]|^d41d8cd98f00b204e9800998ecf8427e$"
#: Phrases end with a line, after punctuation, or after a word of seven characters or more.
#: Line breaks and spaces are found first, so that what stands before is read only there.
PHRASE_END = r"[\n ](?:(?<=\n)|(?<=[.,;:!?] )|(?<=\S{7} ))"
#: A fingerprint keeps the smallest phrase hashes up to this number.
MARKS = 64


def paragraph_tree(text: Column) -> Column:
    """The sections of a text, each with its hash and those of its paragraphs.

    Null counts as empty, which is one empty paragraph.
    """
    hashes = F.transform(F.split(F.coalesce(text, F.lit("")), "\n"), F.md5)
    marked = F.transform(hashes, lambda h: F.concat(h, F.when(h.rlike(SECTION_ENDS), "|").otherwise(",")))
    sections = F.filter(F.split(F.array_join(marked, ""), r"\|"), lambda s: s != "")
    return F.transform(sections, lambda s: F.struct(
        F.md5(s).alias("hash"), F.filter(F.split(s, ","), lambda h: h != "").alias("paragraphs")))


def text_fingerprint(text: Column) -> Column:
    """The root of a text's tree, and marks of its phrases: struct(root, marks).

    The marks are the smallest hashes of the distinct phrases, MARKS at most: a sample by
    content, the same for a phrase in any text.
    """
    root = F.sha2(F.array_join(F.transform(paragraph_tree(text), lambda s: s["hash"]), ""), 256)
    phrases = F.filter(F.split(F.coalesce(text, F.lit("")), PHRASE_END), lambda phrase: phrase != "")
    marks = F.sort_array(F.array_distinct(F.transform(phrases, F.crc32)))
    return F.struct(root.alias("root"), F.slice(marks, 1, MARKS).alias("marks"))


def fingerprint_string(fingerprint: Column) -> Column:
    """The root, then eight hexadecimal digits for each mark."""
    return F.concat(fingerprint["root"], F.array_join(
        F.transform(fingerprint["marks"], lambda mark: F.lpad(F.lower(F.hex(mark)), 8, "0")), ""))


def likeness(one: Column, other: Column) -> Column:
    """The share of phrases that two fingerprints have in common, 1 only for equal texts.

    Long texts are compared on the range of hashes that both fingerprints cover. The
    roots count like one more phrase.
    """
    full = [F.when(F.size(side["marks"]) == MARKS, F.element_at(side["marks"], -1)) for side in (one, other)]
    limit = F.coalesce(F.least(*full), F.lit(2 ** 32))
    covered = [F.size(F.filter(side["marks"], lambda mark: mark <= limit)) for side in (one, other)]
    common = F.size(F.array_intersect(one["marks"], other["marks"])) + (one["root"] == other["root"]).cast("int")
    return 2.0 * common / (covered[0] + covered[1] + 2)


def edited_paragraphs(old: Column, new: Column) -> Column:
    """Where a new tree differs: (section, paragraph) numbers from 0 of paragraphs the old one lacks.

    Only the paragraphs of sections that the other tree lacks are looked at. A paragraph
    that only moved is not an edit, nor is a deleted one.
    """
    known = F.flatten(F.transform(F.filter(old, lambda s: ~F.array_contains(new["hash"], s["hash"])), lambda s: s["paragraphs"]))

    def edits(section: Column, i: Column) -> Column:
        places = F.transform(section["paragraphs"], lambda h, j: F.when(
            ~F.array_contains(known, h), F.struct(i.alias("section"), j.alias("paragraph"))))
        return F.when(F.array_contains(old["hash"], section["hash"]), F.slice(places, 1, 0)).otherwise(F.array_compact(places))
    return F.flatten(F.transform(new, edits))


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """doc_id, text, n_chars (code points) and fingerprint, one row for each row of ``docs``.

    Texts are read whole. Null texts stay null and count as empty in the other columns;
    repeated rows get equal fingerprints; an empty table gives no rows. Other columns of
    ``docs`` are left out.
    """
    return docs.select("doc_id", "text", F.coalesce(F.char_length("text"), F.lit(0)).cast("bigint").alias("n_chars"),
                       text_fingerprint(F.col("text")).alias("fingerprint"))


def compare_versions(docs: DataFrame) -> DataFrame:
    """How far every text is from an edited version and from another text.

    ``docs`` is the result of ``fingerprint_documents`` with the columns edited (a text)
    and next_fingerprint. Adds digests and likenesses in the place of texts and fingerprints.
    """
    rows = (docs.withColumnRenamed("fingerprint", "own_print")
            .withColumn("edited_print", text_fingerprint(F.col("edited"))))
    own = F.col("own_print")
    return rows.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), fingerprint_string(own).alias("fingerprint"),
        fingerprint_string(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(own, F.col("edited_print")).alias("near_edited"), likeness(own, F.col("next_fingerprint")).alias("near_next"))
