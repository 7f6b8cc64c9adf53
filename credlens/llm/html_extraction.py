"""Main-text extraction from web pages using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each node contains main text. Independent predictions can
conflict, for example when a long comment looks like prose inside a rejected comment section.
Decoding therefore finds the most likely selection under two constraints: every selected node has a
selected parent, and every selected element has a selected child.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import cache
from math import inf

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from credlens.llm.boosting import BoostedTrees
from credlens.llm.columns import make_text_udf
from credlens.llm.dom import DomForest
from credlens.llm.dom_features import ForestStructure, extract_node_features
from credlens.llm.page_layouts import generate_synthetic_pages

MAX_TRAINING_PAGES = 1000

_NUM_TREES = 60
_TREE_DEPTH = 5
_CHUNK_BYTES = 2**20


@dataclass(frozen=True)
class Extractor:
    """A fitted model that predicts which DOM nodes contain a page's main text."""

    trees: BoostedTrees

    @classmethod
    def from_examples(cls, examples: Iterable[tuple[str, str]]) -> "Extractor":
        """Fit on ``(html, main_text)`` pairs, where the main text has one block per line."""
        examples = list(examples)
        if not examples:
            raise ValueError("there are no labelled pages to learn from")
        forest = DomForest(html for html, _ in examples)
        structure = ForestStructure(forest.parents)
        blocks = [
            {" ".join(line.split()) for line in main_text.split("\n")}
            for _, main_text in examples
        ]
        page_indices = np.cumsum(structure.is_root) - 1
        is_main = [
            bool(text) and text in blocks[page_idx]
            for text, page_idx in zip(forest.texts, page_indices)
        ]
        labels = structure.below(np.array(is_main)) > 0
        return cls(
            BoostedTrees.fit(
                extract_node_features(forest, structure),
                labels,
                _NUM_TREES,
                _TREE_DEPTH,
            )
        )

    def main_texts(self, pages: pa.Array) -> pa.Array:
        """Return each page's selected text blocks in document order, joined by newlines."""
        forest = DomForest(pages.to_pylist())
        structure = ForestStructure(forest.parents)
        margins = self.trees.margins(extract_node_features(forest, structure))
        selected = select_content_nodes(
            forest.parents, list(map(bool, forest.texts)), margins.tolist()
        )
        blocks = [[] for _ in range(len(pages))]
        for text, page_idx, is_selected in zip(
            forest.texts, (np.cumsum(structure.is_root) - 1).tolist(), selected
        ):
            if is_selected and text:
                blocks[page_idx].append(text)
        return pa.array(["\n".join(page_blocks) for page_blocks in blocks], pa.string())


@cache
def default_extractor() -> Extractor:
    """Return an extractor for common page layouts, fitted on synthetic pages on first use."""
    return Extractor.from_examples(generate_synthetic_pages(MAX_TRAINING_PAGES))


def fit_extractor(
    labelled_pages: DataFrame, max_pages: int = MAX_TRAINING_PAGES
) -> Extractor:
    """Fit on a hash-based sample of at most ``max_pages`` rows of ``html`` and ``main_text``.

    Rows with a null in either column are ignored. Raises ``ValueError`` if no rows remain.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = valid_pages.orderBy(xxhash64("html", "main_text")).limit(max_pages)
    return Extractor.from_examples(sample.collect())


def with_main_text(pages: DataFrame, extractor: Extractor | None = None) -> DataFrame:
    """Add a ``text`` column with the main text of each row's ``html``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by newlines. The HTML may be malformed and of any length or depth. The text is
    empty if the page is null, empty or has no main text.
    """
    extract_texts = (extractor or default_extractor()).main_texts
    return pages.withColumn(
        "text", make_text_udf(extract_texts, "string", _CHUNK_BYTES)("html")
    )


def select_content_nodes(
    parents: list[int], is_leaf: list[bool], margins: list[float]
) -> list[bool]:
    """Return the node mask that maximizes the sum of margins under the parent-child constraints.

    Parents must precede their children, and a root is its own parent. Ties select fewer nodes.
    """
    gains = list(margins)
    best_child = [-1] * len(parents)
    positive_gain_sum = [0.0] * len(parents)
    best_gain = [-inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not is_leaf[node]:
            gains[node] += (
                positive_gain_sum[node] if best_gain[node] > 0 else best_gain[node]
            )
        parent, gain = parents[node], gains[node]
        if parent != node:
            if gain > 0:
                positive_gain_sum[parent] += gain
            if gain >= best_gain[parent]:
                best_gain[parent], best_child[parent] = gain, node

    selected = [True] * len(parents)
    for node, parent in enumerate(parents):
        selected[node] = selected[parent] and (
            gains[node] > 0 or best_child[parent] == node
        )
    return selected
