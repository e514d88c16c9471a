"""Page text on odd markup, and its marginals against full enumeration. All pages are made up."""

import time
from itertools import product
from math import exp, prod

import pytest

from tamperscope.llm import page_text
from tamperscope.llm.page_text import PageTree

ARTICLE = "<article><h1>A story</h1><p>It is told here at some length, for everyone to read and enjoy.</p></article>"
TEXT = "A story\nIt is told here at some length, for everyone to read and enjoy."
MODEL = page_text.default_model()


@pytest.mark.parametrize("page", [
    ARTICLE + "<![foo[ x ]]>", "<![if gte IE 9]>" + ARTICLE + "<![endif]>", "<![CDATA[ x ]]>" + ARTICLE, ARTICLE + "<![", ARTICLE + "<!-- open <p>tag</p>",
    "<!doctype" + ">" + ARTICLE, ARTICLE + "<?php echo 1 ?>", ARTICLE + "<!-->"])
def test_odd_markup_neither_fails_nor_shows(page):
    assert MODEL.main_text(page) == TEXT


def test_an_article_without_a_box_around_it():
    second = "And it goes on with a second paragraph that is about as long as the first one was."
    assert MODEL.main_text(f"<html><body>{ARTICLE[9:-10]}<p>{second}</p></body></html>") == f"{TEXT}\n{second}"


@pytest.mark.parametrize("opening, closing", [("<div>", ""), ("<ul><li>", ""), ("<span>", "</b>"), ("<div class=x>", "</div>")])
def test_deep_pages_take_time_in_proportion(opening, closing):
    started = time.process_time()
    tree = PageTree(opening * 10_000 + ARTICLE + closing * 10_000)
    MODEL.marginals(tree)
    assert time.process_time() - started < 5
    assert TEXT.split("\n")[1] in tree.texts


def test_bare_boxes_do_not_hide_an_article():
    assert MODEL.main_text("<div>" * 10_000 + ARTICLE) == TEXT


def test_marginals_equal_full_enumeration():
    tree = PageTree("<body><div class=menu><a href=/>Home</a></div><h1>A title</h1><p>Some text, then more of it.</p></body>")
    own = [sum(MODEL.evidence.get(feature, 0.0) for feature in features) for features in tree.features]
    own[0] -= 3.0  # the root is seldom content
    content, total = [0.0] * len(own), 0.0
    for states in product((0, 1), repeat=len(own)):
        weight = prod(exp(x) for x, state in zip(own, states) if state) * prod(
            MODEL.edges[tree.texts[i] is not None][states[tree.parents[i]]][states[i]] for i in range(1, len(own)))
        total += weight
        content = [x + weight * state for x, state in zip(content, states)]
    assert MODEL.marginals(tree) == pytest.approx([x / total for x in content])
