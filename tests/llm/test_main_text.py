from itertools import product

import numpy as np
import pytest

from exam_analytics.llm.html_tree import parse
from exam_analytics.llm.main_text import (block_features, default_model, extract_main_text, main_text,
                                          node_features)
from exam_analytics.llm.page_examples import example_pages


def blocks(html):
    return [b.text for b in parse(html)[1]]


def test_blocks_of_untidy_pages():
    assert blocks("<p><b>One &amp; two<br>three<p>four  \n five</p></b>six") == [
        "One & two three", "four five", "six"]
    assert blocks("<ul><li>a<li>b</ul><script>if (a < b) '<p>no</p>'</script><!-- <p>no -->c") == [
        "a", "b", "c"]
    assert blocks("<p title='a > b'>x < y &lt;b&gt;</p><p class=\"open") == ["x < y <b>"]
    assert blocks("") == blocks("<p></p>&nbsp;") == []


def test_unseen_labelled_pages():
    pages = example_pages(seed=99)
    right = sum(main_text(html, default_model()) == text for html, text in pages)
    assert right > 0.93 * len(pages)


def test_whole_article_without_its_surroundings():
    # An invented page.
    html = """<!DOCTYPE html><html><head><title>Bees</title><style>p{}</style></head><body>
      <header><a href="/">Home</a> <a href="/news">News</a></header>
      <div class="cookie-notice"><p>We use cookies to make this site better for you.</p></div>
      <article><h1>Bees</h1><p>Bees make honey.</p><p>Yes.</p><form><input><button>Vote</button>
      </form><div class="ad">Buy honey now!</div><p>They live in hives &amp; trees.</p></article>
      <aside><p>Read about wasps, which are not bees at all.</p></aside>
      <section id="comments"><div class="comment"><p>I like this article a lot, thanks.</p></div>
      </section><footer>&copy; 2020</footer></body></html>"""
    assert main_text(html, default_model()) == (
        "Bees\nBees make honey.\nYes.\nThey live in hives & trees.")


@pytest.mark.parametrize("html", [None, "", "<nav><a href='/'>Home</a></nav>", "<" * 3000])
def test_pages_without_article(spark, html):
    pages = spark.createDataFrame([(1, html, "old")], "page_id int, html string, text string")
    row = extract_main_text(pages).first()
    assert row.n_chars == len(row.text) and (row.text == "" or html.startswith("<<"))


def test_marginals_equal_a_sum_over_all_states():
    model = default_model()
    nodes, blocks = parse("<div class=menu>a<a>b</a><p>Bees make honey.</p></div><p>ends</p>")
    total, content = 0.0, np.zeros(len(blocks))
    for states in product(range(3), repeat=len(nodes) + len(blocks)):
        weight = model.root[states[0]]
        for node, state in zip(nodes, states):
            weight *= model.evidence(node_features(node))[state]
            if node.parent >= 0:
                weight *= model.edges[states[node.parent], state]
        for block, state in zip(blocks, states[len(nodes):]):
            weight *= model.evidence(block_features(block))[state]
            weight *= model.leaves[states[block.node], state]
        total += weight
        content += weight * (np.array(states[len(nodes):]) == 1)
    assert len(blocks) == 3
    assert np.allclose(model.content(nodes, blocks), content / total)


def test_deep_pages_with_stray_end_tags():
    nodes, found = parse("<x-a>" * 30_000 + "deep" + "</x-b>" * 30_000 + "</x-a>" * 30_000 + "end")
    assert len(nodes) == 30_001 and [(b.text, b.node) for b in found] == [
        ("deep", 30_000), ("end", 0)]


def test_empty_table_and_repeated_rows(spark):
    pages = spark.createDataFrame([(1, "<p>x")] * 2, "page_id int, html string")
    assert extract_main_text(pages).count() == 2
    assert extract_main_text(pages.limit(0)).count() == 0
