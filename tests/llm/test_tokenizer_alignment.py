"""Token links against a plain alignment of whole texts with both tokenizer libraries."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tamperscope.llm.token_links import byte_level_tokens
from tamperscope.llm.tokenizer_alignment import FIRST, SECOND, align_tokenizers


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, FIRST), encoding="utf-8") as first, open(os.path.join(folder, SECOND), "rb") as second:
        return first.read(), second.read()


def plain_alignment(texts, tokenizer_json, piece_model):
    """All links of all texts, pair by pair."""
    a, b = Tokenizer.from_str(tokenizer_json), SentencePieceProcessor(model_proto=piece_model)
    a.encode_special_tokens = True
    shown = byte_level_tokens(a.get_vocab(with_added_tokens=False))

    def piece(i):
        name = b.id_to_piece(i)
        return bytes.fromhex(name[3:5]) if b.is_byte(i) else name.replace("▁", " ").encode()
    found, docs = [], Counter()
    for text in texts:
        sides = [[], []]
        if text:
            sides = [[(i, shown[i]) for i in a.encode(" " + text, add_special_tokens=False).ids], [(i, piece(i)) for i in b.encode(text)]]
            if any(b"".join(token for _, token in side) != (" " + text).encode() for side in sides):
                sides = [[], []]
        ends = []
        for side in sides:
            at, reached = 0, []
            for _, token in side:
                at += len(token)
                reached.append(at)
            ends.append(reached)
        cuts = sorted(set(ends[0]) & set(ends[1]))
        groups, low = [], 0
        for cut in cuts:
            groups.append([[i for (i, _), end in zip(side, reached) if low < end <= cut] for side, reached in zip(sides, ends)])
            low = cut
        links = [(x, y) for one, other in groups for x in one for y in other]
        docs.update(set(links))
        found.append((len(sides[0]), len(sides[1]), len(groups), links,
                      ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)))
    best = defaultdict(int)
    for (x, _), n in docs.items():
        best[x] = max(best[x], n)
    return [(n_a, n_b, n_groups, len(links), sum(docs[link] == best[link[0]] for link in links), sum(docs[link] for link in links),
             hashlib.sha256(groups.encode()).hexdigest() if groups else "") for n_a, n_b, n_groups, links, groups in found]


@pytest.mark.parametrize("head", [400_000, 3, 0])
def test_links_equal_a_plain_alignment(spark, files, head):
    draw = random.Random(3)
    parts = ["the", " ", "  ", "\n", "\t", "é", "ß", "▁", "日本語", " ", "　", "🙂", "1234", "don't", "'s", ".", "!!", "Straße", "é",
             "<s>", "</s>", "<0x0A>", "<|endoftext|>", "\x00", "}\r\n", "unbelievable", "zzqx", "ing", "A", " word", "-" * 9]
    texts = [None, "", " ", "\n", "a", "a▁b", "xyz" * 2000, " lead", "trail ", *("".join(draw.choices(parts, k=draw.randint(1, 30))) for _ in range(300))]
    texts += texts[-40:]
    rows = [(i, text, 7) for i, text in enumerate(texts)]
    found = align_tokenizers(spark.createDataFrame(rows, "doc_id bigint, text string, row int"), *files, head=head).collect()
    assert [tuple(row)[1:] for row in sorted(found)] == plain_alignment(texts, *files)


def test_an_empty_table_and_missing_ids(spark, files):
    schema = "doc_id bigint, text string"
    assert align_tokenizers(spark.createDataFrame([], schema), *files).count() == 0
    assert [row.n_groups for row in align_tokenizers(spark.createDataFrame([(None, "a b")], schema), *files).collect()] == [2]
