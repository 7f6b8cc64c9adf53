"""Feature extraction for every node of a DOM forest, vectorized across its pages."""

import numpy as np

from credlens.llm.columns import sizes_to_offsets
from credlens.llm.dom import DomForest, ElementFlag

# Groups of tags with similar roles, numbered from 1. All other tags map to 0.
TAG_FAMILIES = (
    "h1",
    "h2 h3 h4 h5 h6",
    "p blockquote pre figure figcaption",
    "ul ol li dl dt dd",
    "table caption thead tbody tfoot tr th td",
)

_FAMILY_BY_TAG = {
    tag: n for n, tags in enumerate(TAG_FAMILIES, 1) for tag in tags.split()
}
_HEADER_MASK = ElementFlag.HEADER_TAG | ElementFlag.HEADER_TOKEN
_BOILERPLATE_MASK = (
    ElementFlag.FURNITURE_TAG | ElementFlag.FURNITURE_TOKEN | ElementFlag.COMMENT_TOKEN
)
_CONTENT_FLAGS = (
    ElementFlag.ARTICLE_TAG,
    ElementFlag.MAIN_TAG,
    ElementFlag.CONTENT_TOKEN,
)


class ForestStructure:
    """The node hierarchy of a forest. The subtree of node ``i`` spans ``[i, ends[i])``."""

    def __init__(self, parents: list[int]) -> None:
        ends = list(range(1, len(parents) + 1))
        depths = [0] * len(parents)
        for node in reversed(range(len(parents))):
            if ends[node] > ends[parents[node]]:
                ends[parents[node]] = ends[node]
        for node, parent in enumerate(parents):
            depths[node] = depths[parent] + (parent != node)
        self.parents, self.ends, self.depths = (
            np.array(values, np.int64) for values in (parents, ends, depths)
        )
        self.nodes = np.arange(len(parents))
        self.is_root = self.depths == 0
        self.roots = np.maximum.accumulate(self.nodes * self.is_root)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parents, values * ~self.is_root, len(self.nodes))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return whether each node or any of its ancestors is in ``mask``."""
        return mask[self.nearest(mask)]

    def page_highest(self, values: np.ndarray) -> np.ndarray:
        """Return the maximum value on each node's page. Values must be non-negative."""
        page_max = np.zeros_like(values)
        np.maximum.at(page_max, self.roots, values)
        return page_max[self.roots]


def extract_node_features(forest: DomForest, tree: ForestStructure) -> np.ndarray:
    """Return one row per node with tag, flag, subtree, sibling and ancestor features."""
    node_chars = np.fromiter(map(len, forest.texts), np.int64, len(forest.texts))
    link_chars = np.array(forest.link_chars, np.int64)
    flags = np.array(forest.marks, np.int64)
    family = np.array([_FAMILY_BY_TAG.get(tag, 0) for tag in forest.tags], np.int64)
    is_leaf, roots = node_chars > 0, tree.roots
    chars = tree.below(node_chars)
    n_leaves = tree.below(is_leaf)
    link_density = tree.below(link_chars) / chars.clip(1)

    # Content wrappers can have boilerplate-like names, so check for a title or <main> inside.
    has_boilerplate_flag = (flags & _BOILERPLATE_MASK) > 0
    is_title = is_leaf & (family == 1)
    has_title = tree.below(is_title) > 0
    in_boilerplate = tree.within(
        has_boilerplate_flag
        & ~has_title
        & (tree.below(flags & ElementFlag.MAIN_TAG) == 0)
    )
    in_header = tree.within((flags & _HEADER_MASK) > 0)
    node_prose = (node_chars - link_chars) * ~in_boilerplate * ~in_header
    prose = tree.below(node_prose)
    prose_share = prose / prose[roots].clip(1)

    # A page's core is the element with the most prose in its children and grandchildren.
    child_prose = tree.of_children(node_prose)
    content_score = child_prose + tree.of_children(child_prose)
    is_core = (content_score == tree.page_highest(content_score)) & (content_score > 0)

    element = np.where(
        is_leaf & (n_leaves[tree.parents] == 1), tree.parents, tree.nodes
    )
    parent = tree.parents[element]
    n_siblings = tree.of_children(chars > 0)[parent]
    group_id = tree.parents * (len(TAG_FAMILIES) + 1) + family
    chars_before = sizes_to_offsets(node_chars)[:-1]
    prose_before = sizes_to_offsets(node_prose)[:-1]
    titles_before = sizes_to_offsets(is_title)[:-1]

    columns = [
        is_leaf,
        tree.depths,
        *(family == n + 1 for n in range(len(TAG_FAMILIES))),
    ]
    columns += [(flags & flag) > 0 for flag in ElementFlag]
    columns += [
        np.log1p(chars),
        chars / tree.below(~is_leaf).clip(1),
        link_density,
        prose_share,
    ]
    columns += [n_leaves, has_title, tree.below(is_core) > 0, tree.within(is_core)]
    columns += [
        n_siblings,
        np.bincount(group_id)[group_id[element]],
        chars / chars[parent].clip(1),
    ]
    columns += [
        chars[parent] / n_siblings.clip(1),
        link_density[parent],
        prose_share[parent],
    ]
    columns += [
        (chars_before - chars_before[parent]) / chars[parent].clip(1),
        has_title[parent],
    ]
    columns += [(prose_before - prose_before[roots]) / prose[roots].clip(1)]
    columns += [has_title[roots] & (titles_before == titles_before[roots]) & ~has_title]
    columns += [in_boilerplate, in_header, tree.within(has_boilerplate_flag)]
    columns += [tree.within((flags & ElementFlag.COMMENT_TOKEN) > 0)]
    for is_target in (is_title, is_core):
        # Distance up to the lowest common ancestor, then down to the page's title or core.
        lca_depth = tree.depths[tree.nearest(tree.below(is_target) > 0)]
        columns += [
            tree.depths - lca_depth,
            tree.page_highest(tree.depths * is_target) - lca_depth,
        ]
    for flag in _CONTENT_FLAGS:
        # 2 = inside a flagged element, 1 = contains one, -1 = outside one, 0 = none on the page.
        is_flagged = ((flags & flag) > 0) & ~in_boilerplate & (chars > 0)
        contains = tree.below(is_flagged) > 0
        inside = tree.within(is_flagged)
        columns += [np.select([inside, contains, contains[roots]], [2, 1, -1])]
        columns += [np.where(inside, prose_share[tree.nearest(is_flagged)], -1)]
    return np.array(columns, np.float32).T
