"""The corpus operators against plain Python on small made-up rows, odd ones included."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tamperscope.llm import near_duplicates as nearness
from tamperscope.llm import packed_tokens, page_text, quality_rules
from tamperscope.llm.byte_pairs import CHUNK, RANKS, token_digests
from tamperscope.llm.components import connected_components
from tamperscope.llm.near_duplicates import keep_one_per_group, near_duplicates
from tamperscope.llm.private_data import hide_private_data
from tamperscope.llm.repeated_passages import remove_repeated_passages
from tamperscope.llm.similar_vectors import similar_vectors
from tamperscope.llm.site_quality import judge_sites_and_texts
from tamperscope.llm.source_mixing import keep_probabilities, mix_documents, rake, topic_centres
from tamperscope.llm.token_pieces import json_encoder, rank_encoder

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = " ".join(f"w{i * i % 97}x{i}" for i in range(120))
#: Made up: short, null, empty, repeated, long and non-ASCII texts.
ROWS = [(1, PROSE), (2, PROSE.replace("w4x2 ", "changed ")), (3, None), (4, ""), (5, " \n\t "), (6, "one two"), (6, "one two"),
        (7, "é " * 40), (8, "ab cd " * 40), (9, " ".join(f"z{i}" for i in range(50))), (None, PROSE),
        (10, "start " + " ".join(f"z{i}" for i in range(50)))]


@pytest.fixture(scope="module")
def docs(spark):
    """With a column whose name an operator might use itself."""
    rows = [(i, t, "en" if i != 9 else None, "s" if i != 8 else None, 7) for i, t in ROWS]
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, s int")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1, 0), (9, 1, 0), (8, 0, 0)], "doc_id bigint, quality int, toxic int")


def test_near_duplicates_link_on_full_sets(docs):
    found = {r.doc_id: r for r in near_duplicates(docs, 3, 85).collect()}
    assert found[2].component_id == 1 and not found[2].kept
    assert found[10].component_id == 9
    assert [found[i].n_shingles for i in (3, 4, 5, 6)] == [0, 0, 0, 1]
    assert all(found[i].kept for i in (1, 3, 4, 5, 6, 7, 8, 9, None))
    assert found[None].component_id is None


def test_few_pairs_of_clearly_different_texts_are_confirmed(spark, monkeypatch):
    # Made-up texts: one text with nine words of each copy replaced, so that two copies share about 60 %.
    draw, rows = np.random.default_rng(5), []
    for i in range(150):
        words = [f"w{j}" for j in range(200)]
        for k in range(9):
            words[22 * k + int(draw.integers(3, 19))] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    rows.append((150, rows[7][1] + " end"))
    confirmed, confirm = [], nearness.confirmed_links

    def counted(docs, pairs, *more):
        confirmed.append(pairs.count())
        return confirm(docs, pairs, *more)

    monkeypatch.setattr(nearness, "confirmed_links", counted)
    found = {row.doc_id: row.component_id for row in near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()}
    assert found == {i: i for i in range(150)} | {150: 7}
    assert confirmed[1] < 150 * 149 / 2 / 10


def test_few_pairs_just_below_the_threshold_are_confirmed(spark, monkeypatch):
    # Made-up texts: one text with five words of each copy replaced, so that two copies share about 74 %.
    draw, rows = np.random.default_rng(6), []
    for i in range(150):
        words = [f"w{j}" for j in range(200)]
        for k in range(5):
            words[40 * k + int(draw.integers(3, 37))] = f"own{i}x{k}"
        rows.append((i, " ".join(words)))
    rows.append((150, rows[7][1] + " end"))
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in (text.split() for _, text in rows)]
    links = [(a, b) for b in range(151) for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    assert links == [(7, 150)]
    confirmed, confirm = [], nearness.confirmed_links

    def counted(docs, pairs, *more):
        confirmed.append(pairs.count())
        return confirm(docs, pairs, *more)

    monkeypatch.setattr(nearness, "confirmed_links", counted)
    found = {row.doc_id: row.component_id for row in near_duplicates(
        spark.createDataFrame(rows, "doc_id bigint, text string"), 3, 85).collect()}
    assert found == {i: i for i in range(150)} | {150: 7}
    assert confirmed[1] < 150 * 149 / 2 / 10


def test_parity_bits_never_overstate_a_difference():
    draw = np.random.default_rng(7)
    pool = draw.integers(0, 2 ** 64, 6000, dtype=np.uint64)
    sets = [np.unique(draw.choice(pool, size)) for size in (0, 1, 5, 300, 320, 3000, 5000)]
    bits = nearness.parities(np.concatenate(sets), np.cumsum([0, *map(len, sets)])).reshape(len(sets), -1)
    for a, x in zip(sets, bits):
        for b, y in zip(sets, bits):
            assert np.bitwise_count(x ^ y).sum() <= len(np.setxor1d(a, b))


def test_chains_of_near_duplicates_stay_whole(spark):
    """Many texts, each close to its neighbours only: no single one links them all."""
    words = [f"v{i}" for i in range(800)]
    chains = [" ".join(words[4 * i:4 * i + 200]) for i in range(60)]
    others = [" ".join(f"{x}{'q' if k % 25 == n else ''}" for k, x in enumerate(words[600:800])) for n in range(20)]
    texts = chains + others
    sets = [{tuple(w[k:k + 3]) for k in range(len(w) - 2)} for w in map(str.split, texts)]
    expected = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]) and expected[a] != expected[b]:
                low, high = sorted((expected[a], expected[b]))
                expected = [low if c == high else c for c in expected]
    found = near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), 3, 85)
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == expected


def test_one_document_of_a_group_stays(docs):
    kept = keep_one_per_group(docs)
    assert kept.columns == ["doc_id", "text", "lang", "source", "s"]
    assert Counter(r.doc_id for r in kept.collect()) == Counter([1, 3, 4, 5, 6, 7, 8, 9, None])


def test_components_reach_the_smallest_node_of_a_path(spark):
    edges = [(i, i + 1) for i in range(40, 70)] + [(3, 3), (9, 5), (5, 9)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert found == {**dict.fromkeys(range(40, 71), 40), 5: 5, 9: 5}


def test_repeated_passages_match_brute_force(docs):
    size = 35
    words = [(i, WORD.findall(t or "")) for i, t in ROWS]
    seen = Counter(tuple(w[k:k + size]) for _, w in words for k in range(len(w) - size + 1))
    expected = Counter()
    for i, w in words:
        gone = {p for k in range(len(w) - size + 1) if seen[tuple(w[k:k + size])] > 1 for p in range(k, k + size)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        expected[i, len(w), len(gone), hashlib.sha256(kept.encode()).hexdigest()] += 1
    assert Counter(map(tuple, remove_repeated_passages(docs).collect())) == expected


def test_quality_counts_and_learned_rule(docs, labels):
    found = {r.doc_id: r for r in quality_rules.judge_quality(docs, labels).collect()}
    assert (found[8].n_words, found[8].n_repeat_words, found[8].base_failed) == (80, 80, True)
    assert found[3].n_words == 0 and not found[3].kept and found[1].kept
    rows = [(0.1 * i, *[0.0] * 7, int(i >= 6), int(i < 6)) for i in range(12)] * 3
    (rule,) = quality_rules.learn_rules([(*r[:7], float(n), *r[8:]) for n, r in enumerate(rows)])[:1]
    assert rule[0][:2] == ("symbol_share", ">=") and 0.5 < rule[0][2] < 0.6
    assert quality_rules.keep_good_documents(docs, labels).columns == docs.columns


def test_pseudonyms_keep_format_and_links(spark):
    # Made-up private data.
    texts = ["card 4111 1111 1111 1111, ip 10.1.2.3", "again 4111 1111 1111 1111", "no card 4111 1111 1111 1112",
             "born 1987-02-28 not 1987-02-30", "mail a.b@x.org", None, ""]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r.text for r in hide_private_data(rows, key="k").orderBy("doc_id").collect()]
    card = re.search(r"\d{4} \d{4} \d{4} \d{4}", found[0]).group()
    assert card in found[1] and card != "4111 1111 1111 1111"
    digits = [int(d) for d in card.replace(" ", "")][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert found[2] == texts[2] and "10.1.2.3" not in found[0]
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d not 1987-02-30", found[3]) and "1987-02-28" not in found[3]
    assert found[4].endswith("@x.org") and "a.b@" not in found[4] and found[5:] == [None, ""]


def test_card_numbers_beside_other_numbers_are_hidden(spark):
    # Made-up card number; joined with its neighbours it has no valid check digit.
    card = "4111 1111 1111 1111"
    texts = [f"{card}.", f"{card} 123", f"12 {card}", f"1 {card} 2", "4111 1111 1111 1112 123"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = [r.text for r in hide_private_data(rows, "key").orderBy("doc_id").collect()]
    hidden = found[0][:-1]
    assert hidden != card and found[1:] == [f"{hidden} 123", f"12 {hidden}", f"1 {hidden} 2", texts[4]]


def test_mixing_reaches_margins(docs):
    tokens, groups = np.array([80.0, 10, 5, 5]), [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    weights = rake(tokens, groups, [np.array([0.5, 0.5]), np.array([0.4, 0.6])]) * tokens
    assert np.allclose(np.bincount(groups[0], weights) / 100, [0.5, 0.5], atol=1e-4)
    assert np.allclose(np.bincount(groups[1], weights) / 100, [0.4, 0.6], atol=1e-4)
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns and {3, 4, 5} <= {r.doc_id for r in mixed.collect()}


def test_mix_is_as_large_as_its_targets_allow():
    cells = [("a", "en", 0, 60), ("a", "de", 0, 20), ("b", "en", 0, 10), ("b", "de", 0, 10)]
    own = {"a": 0.8, "b": 0.2}, {"en": 0.7, "de": 0.3}, {0: 1.0}
    assert np.allclose(keep_probabilities(cells, own), 1)
    assert np.allclose(keep_probabilities(cells, own, keep=0.25), 0.25)
    # All 30 German tokens are half of the largest even mix.
    chances = np.array(keep_probabilities(cells, (own[0], {"en": 0.5, "de": 0.5}, own[2])))
    kept = chances * [60, 20, 10, 10]
    assert abs(kept.sum() - 60) < 1 and abs(kept[1] + kept[3] - 30) < 0.5 and chances.max() <= 1


def test_topics_are_learned_from_all_documents(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "IF(id = 7, 'another topic', 'same words') AS text", "'en' AS lang")
    assert len(topic_centres(docs, 2)[1]) == 2


def test_byte_pairs_equal_the_library_also_in_chunks(spark):
    texts = [PROSE * (2 * CHUNK // len(PROSE) + 1), "x" * (CHUNK + 9), "don't  stop 漢字\n\n", None]
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS), "rb") as file:
        encode, _ = rank_encoder(file.read())
    for text, row in zip(texts, token_digests(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
                         .orderBy("doc_id").collect()):
        ids = np.array(encode([text or ""])[0], "<u4")
        assert (row.n_tokens, row.ids_sha256) == (len(ids), hashlib.sha256(ids.tobytes()).hexdigest())
        assert row.decoded_sha256 == hashlib.sha256((text or "").encode()).hexdigest()


def test_packed_tokens_round_trip_and_checksum(spark, docs, scratch):
    ids = np.random.default_rng(1).zipf(1.3, 150_000).clip(max=50_000).astype(np.uint32)
    payload = packed_tokens.pack(ids)
    assert (packed_tokens.unpack(payload) == ids).all() and len(packed_tokens.unpack(packed_tokens.pack(ids[:0]))) == 0
    assert (packed_tokens.unpack(payload, 1, 2) == ids[packed_tokens.BLOCK:2 * packed_tokens.BLOCK]).all()
    with pytest.raises(ValueError):
        packed_tokens.unpack(payload[:len(payload) // 2] + bytes(40) + payload[len(payload) // 2 + 40:])
    packed_tokens.write_tokens(docs, f"{scratch}/tokens")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packed_tokens.TOKENIZER), encoding="utf-8") as file:
        encode = json_encoder(file.read())
    start = 0
    for row in packed_tokens.read_tokens(spark, f"{scratch}/tokens").orderBy("start").collect():
        own = np.array(encode([dict(ROWS)[row.doc_id] or ""])[0] + [packed_tokens.END_ID], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(own), zlib.crc32(own.tobytes()))
        start += len(own)


def test_page_text_on_layouts_it_was_not_trained_on():
    # Made-up pages.
    story = "<h1>A &amp; B</h1><p>First  paragraph<br>of it.</p><p>Yes.<p>Third one, left open"
    page = ('<html><head><title>T</title><script>x="</p>"</script></head><body><div class="navigation menu"><a href="/">Home</a></div>'
            f'<article class="story">{story}</article><div class="comments"><p>A reader says no, and says it at length.</p></div>'
            '<aside class="sidebar"><p>Other things to read on this site.</p></aside><footer>&copy; 2020</footer></body></html>')
    model = page_text.default_model()
    assert model.main_text(page) == "A & B\nFirst paragraph of it.\nYes.\nThird one, left open"
    assert [model.main_text(html) for html in (None, "", "<nav><a href='/'>x</a></nav>")] == ["", "", ""]


@pytest.mark.parametrize("start", ["<body>", "", "<noscript><img src=x></noscript><body>"])
def test_page_text_without_the_end_tag_of_the_head(start):
    # Made-up page.
    page = f"<!doctype html><html><head><meta charset=utf-8><title>T</title>{start}<article><h1>A story</h1><p>It is told here at some length, for all to read.</article>"
    assert page_text.default_model().main_text(page) == "A story\nIt is told here at some length, for all to read."


def test_similar_vectors_match_brute_force(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(30, 16))
    vectors = (centres[rng.integers(0, 30, 300)] + 0.3 * rng.normal(size=(300, 16))).astype(np.float32)
    odd = [None, [0.0] * 16, [float("nan")] * 16, vectors[0].tolist()]
    rows = list(enumerate([*map(np.ndarray.tolist, vectors), *odd]))
    found = {r.vec_id: r for r in similar_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")).collect()}
    unit = np.vstack((vectors, vectors[:1])).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    assert sum(found[i].n_links for i in range(300)) >= 0.98 * links[:300].sum()
    assert found[303].component_id == found[0].component_id and all(found[i].n_links == 0 and found[i].kept for i in (300, 301, 302))


def test_site_quality_finds_toxic_words_of_held_out_texts(spark):
    rows = [(i, f"{PROSE[i % 50 * 8:i % 50 * 8 + 90]} {'nastyword' if i % 4 == 0 else 'kind'}", "en", f"s{i % 3}") for i in range(800)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string")
    labels = spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(400)], "doc_id bigint, quality int, toxic int")
    wrong = [r.doc_id for r in judge_sites_and_texts(docs, labels).collect() if r.kept == (r.doc_id % 4 == 0)]
    assert not wrong


def test_site_quality_finds_toxic_words_of_a_small_language(spark):
    """Made-up words; copies of one toxic text must not make its ordinary words telling."""
    rows = [(i, f"{PROSE[i % 50 * 8:i % 50 * 8 + 90]} n{i} {f'nastyword{i % 8}' if i % 4 == 0 else 'kind'}", "en") for i in range(4000)]
    rows += [(i, f"{PROSE[i % 50 * 8:i % 50 * 8 + 90]} n{i} {'feapalabra' if i % 10 == 0 else 'amable'}", "es") for i in range(4000, 4400)]
    rows += [(i, "copied harmless nastyword0", "es") for i in range(4400, 4420)] + [(4420, "one harmless remark", "es")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("source", F.lit("s"))
    toxic = {i for i, text, _ in rows if "nastyword" in text or "feapalabra" in text}
    labels = spark.createDataFrame([(i, 1, int(i in toxic)) for i, _, _ in rows if i % 40 < 20 or i >= 4400], "doc_id bigint, quality int, toxic int")
    judged = {r.doc_id: r.kept for r in judge_sites_and_texts(docs, labels).collect()}
    for lang in ("en", "es"):
        held_out = [i for i, _, of in rows if of == lang and i % 40 >= 20 and i < 4400]
        assert not [i for i in held_out if judged[i] == (i in toxic)]
    assert judged[4420]


@pytest.mark.parametrize("operator", [near_duplicates, remove_repeated_passages, hide_private_data, mix_documents, token_digests])
def test_empty_tables_give_empty_results(docs, operator):
    assert operator(docs.limit(0)).count() == 0
