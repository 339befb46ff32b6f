"""Main text of web pages by a graphical model on the tree of the page.

Every block element and every text block is a node with a hidden state: content,
surroundings, or (elements only) outside, which is what the article lies in. Tag,
class words, length and links speak for a state, and a potential ties the states of
parent and child. Messages pass from the leaves to the root and back, which gives
the exact probability of each text block to be content. All potentials are counted from labelled pages.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from .html_tree import Block, Node, parse
from .page_examples import example_pages
from .words import slices

AROUND, CONTENT, OUTSIDE = range(3)
SMOOTHING = 0.5
RARE = 5

_EVEN = np.ones(3)


class PageModel:
    """State potentials of features, and of parent and child."""

    def __init__(self, features: dict[str, np.ndarray], edges: np.ndarray, leaves: np.ndarray,
                 root: np.ndarray):
        self.features, self.edges, self.leaves, self.root = features, edges, leaves, root

    def evidence(self, features: Iterable[str]) -> np.ndarray:
        value = _EVEN
        for feature in features:
            value = value * self.features.get(feature, _EVEN)
        return value / value.max()

    def content(self, nodes: list[Node], blocks: list[Block]) -> list[float]:
        """Probability of each block to be content."""
        own = [self.evidence(node_features(node)) for node in nodes]
        leaves = [self.evidence(block_features(block)) for block in blocks]
        up = [value.copy() for value in own]
        from_block = [self.leaves @ leaf for leaf in leaves]
        for block, message in zip(blocks, from_block):
            up[block.node] *= message
            up[block.node] /= up[block.node].max()
        from_node = [_EVEN] * len(nodes)
        for at in range(len(nodes) - 1, 0, -1):
            from_node[at] = self.edges @ up[at]
            parent = nodes[at].parent
            up[parent] *= from_node[at]
            up[parent] /= up[parent].max()
        belief = [self.root * up[0]]
        for at in range(1, len(nodes)):
            without = belief[nodes[at].parent] / from_node[at]
            value = (without / without.max()) @ self.edges * up[at]
            belief.append(value / value.max())
        shares = []
        for block, leaf, message in zip(blocks, leaves, from_block):
            value = (belief[block.node] / message) @ self.leaves * leaf
            shares.append(float(value[CONTENT] / value.sum()))
        return shares


def node_features(node: Node) -> list[str]:
    return [f"<{node.tag}>", *node.names]


def block_features(block: Block) -> list[str]:
    return [f"linked {round(2 * block.linked)}", f"length {min(3, len(block.text) // 40)}"]


def fit_page_model(pages: Iterable[tuple[str, str]]) -> PageModel:
    """Count the potentials from pages given as HTML and main text, one block a line.

    The pages are held in memory: some hundreds are enough, and each may be of
    another site.
    """
    seen = [Counter() for _ in range(3)]
    states = np.zeros(3)
    edges, leaves, root = (np.full(shape, SMOOTHING) for shape in ((3, 3), (3, 3), 3))
    leaves[:, OUTSIDE] = 0
    for html, text in pages:
        nodes, blocks = parse(html)
        kept = set(text.split("\n"))
        counts = np.zeros((len(nodes), 2))
        labels = [CONTENT if block.text in kept else AROUND for block in blocks]
        for block, label in zip(blocks, labels):
            counts[block.node, label] += 1
        for at in range(len(nodes) - 1, 0, -1):
            counts[nodes[at].parent] += counts[at]
        # The article is the deepest element that holds all content.
        article = int(np.flatnonzero(counts[:, CONTENT] == counts[0, CONTENT])[-1])
        outside = {0}
        while article:
            article = nodes[article].parent
            outside.add(article)
        of_node = np.where(counts[:, CONTENT] > 0, CONTENT, AROUND)
        of_node[list(outside)] = OUTSIDE
        root[of_node[0]] += 1
        for node, label in zip(nodes, of_node):
            states[label] += 1
            seen[label].update(node_features(node))
            if node.parent >= 0:
                edges[of_node[node.parent], label] += 1
        for block, label in zip(blocks, labels):
            states[label] += 1
            seen[label].update(block_features(block))
            leaves[of_node[block.node], label] += 1
    features = {}
    for feature in set().union(*seen):
        found = np.array([s[feature] for s in seen])
        if found.sum() >= RARE:
            features[feature] = found / states + SMOOTHING / states.sum()
            features[feature] /= features[feature].max()
    return PageModel(features, edges / edges.sum(axis=1, keepdims=True),
                     leaves / leaves.sum(axis=1, keepdims=True), root / root.sum())


@lru_cache(maxsize=1)
def default_model() -> PageModel:
    return fit_page_model(example_pages())


def main_text(html: str, model: PageModel) -> str:
    """Content blocks of a page in order, joined by line ends."""
    nodes, blocks = parse(html)
    shares = model.content(nodes, blocks)
    return "\n".join(b.text for b, share in zip(blocks, shares) if share >= 0.5)


def extract_main_text(pages: DataFrame, model: PageModel | None = None) -> DataFrame:
    """Add ``text``, the main text of ``html``, and ``n_chars``, its length in characters.

    A null or empty page, or one without an article, has an empty text. Repeated
    rows all stay. Older columns with these names are replaced.
    """
    pages = pages.drop("text", "n_chars")
    schema = pages.schema.simpleString()[7:-1]
    shared = pages.sparkSession.sparkContext.broadcast(model or default_model())

    def extract(batches):
        for batch in batches:
            for part in slices(batch, "html"):
                texts = [main_text(html or "", shared.value)
                         for html in part.column("html").to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(texts, pa.string()),
                     pa.array([len(text) for text in texts], pa.int64())],
                    [*part.schema.names, "text", "n_chars"])

    return pages.mapInArrow(extract, f"{schema},text:string,n_chars:bigint")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet").select("page_id", "url", "html")
    return extract_main_text(pages).drop("html")
