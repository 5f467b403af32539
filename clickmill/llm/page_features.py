"""Language-independent DOM node features for the content extractor."""

import numpy as np

from clickmill.llm.page_trees import CONTAINER, HEADING, ITEM, TITLE, DomNodes


class _Forest:
    """Aggregations over a batch of DOM trees. Nodes are in document order, so a subtree is the range ``[node, stop)``."""

    def __init__(self, nodes: DomNodes):
        self.index = np.arange(len(nodes.parent))
        self.roots = np.flatnonzero(nodes.parent == self.index)
        self.page = np.cumsum(nodes.parent == self.index) - 1
        self.root = self.roots[self.page]
        stops = (self.index + 1).tolist()
        parents = nodes.parent.tolist()
        for node in reversed(range(len(stops))):
            stops[parents[node]] = max(stops[parents[node]], stops[node])
        self.stop = np.array(stops)

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes that precede each node in its page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.stop] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.stop, values, len(values) + 1)[:-1])

    def best(self, values: np.ndarray) -> np.ndarray:
        """For each node, return the index of the first node in its page with the maximum value."""
        is_max = values == np.maximum.reduceat(values, self.roots)[self.page]
        return np.minimum.reduceat(
            np.where(is_max, self.index, len(values)), self.roots
        )[self.page]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def contains_marked_leaf(nodes: DomNodes, leaf_mask: np.ndarray) -> np.ndarray:
    """Return whether each node is a marked leaf or an ancestor of one."""
    return _Forest(nodes).below(leaf_mask) > 0


def node_features(nodes: DomNodes) -> np.ndarray:
    """Return the feature matrix, with one row per node."""
    forest = _Forest(nodes)
    parent = nodes.parent
    is_leaf = nodes.chars > 0
    chars = forest.below(nodes.chars)
    leaves = forest.below(is_leaf)
    page_share = _safe_ratio(chars, chars[forest.root])
    link_density = _safe_ratio(forest.below(nodes.link_chars), chars)
    is_title = is_leaf & (nodes.kind == TITLE)
    titles = forest.below(is_title)
    controls = forest.below(nodes.controls)
    subtree_features = [
        is_leaf,
        nodes.kind,
        nodes.depth,
        chars,
        leaves,
        page_share,
        link_density,
        titles,
        controls,
        _safe_ratio(chars, leaves),
        _safe_ratio(chars, forest.below(nodes.inline_tags + ~is_leaf)),
        _safe_ratio(forest.below(nodes.stops), chars),
        _safe_ratio(forest.before(nodes.chars), chars[forest.root]),
    ]

    # A page-level wrapper may be named after its sidebar or be a form, but that does not make it boilerplate.
    is_wrapper = (page_share > 0.98) | ((titles > 0) & (page_share > 0.4))
    boilerplate_depth = forest.above((nodes.furniture > 0) & ~is_wrapper)
    own_prose = (nodes.chars - nodes.link_chars) * (boilerplate_depth == 0)
    prose = forest.below(own_prose)
    content = nodes.content * (boilerplate_depth == 0)
    attribute_features = [
        nodes.furniture,
        nodes.content,
        boilerplate_depth,
        forest.above(nodes.furniture),
        forest.above((nodes.furniture > 0) & (titles == 0) & ~is_wrapper),
        forest.above(content),
        forest.above(content > 1),
        forest.below(content),
        forest.below(content)[forest.root]
        - forest.above(content)
        - forest.below(content)
        + content,
        forest.below(nodes.furniture)[forest.root],
        _safe_ratio(prose, prose[forest.root]),
        _safe_ratio(prose, chars),
    ]

    # If a leaf is the only one under its parent, use the parent block for its sibling features.
    block = np.where(is_leaf & (leaves[parent] == 1), parent, forest.index)
    block_parent = parent[block]
    sibling_groups = np.unique(
        parent * (nodes.look.max() + 1) + nodes.look, return_inverse=True
    )[1]
    similar_siblings = np.bincount(sibling_groups, chars > 0)[sibling_groups]
    max_child_chars = np.zeros_like(chars)
    np.maximum.at(max_child_chars, parent, chars * (parent != forest.index))
    is_record = (similar_siblings > 1) & (leaves > 1) & (nodes.kind <= ITEM)
    sibling_features = [
        np.bincount(parent, chars > 0, len(parent))[block_parent],
        similar_siblings[block],
        _safe_ratio(chars, chars[block_parent]),
        _safe_ratio(chars, max_child_chars[block_parent]),
        link_density[block_parent],
        controls[block_parent],
        titles[block_parent],
        _safe_ratio(chars, leaves)[block_parent],
        _safe_ratio(prose, prose[forest.root])[block_parent],
        forest.above(is_record),
        forest.above(
            is_record & (forest.below(is_leaf & (nodes.kind >= HEADING)) == 0)
        ),
    ]

    # Position relative to two landmarks: the most likely headline, and the element whose own paragraphs have the most prose.
    headline_score = (
        1 + 4 * is_title + 2 * (link_density < 0.5) + (boilerplate_depth == 0)
    )
    headline = forest.best(headline_score * (is_leaf & (nodes.kind >= HEADING)))
    body = forest.best(
        np.bincount(
            block_parent,
            own_prose * np.where(nodes.kind == CONTAINER, 0.5, 1),
            len(parent),
        )
    )
    link_leaves_before = forest.before(is_leaf & (link_density > 0.5))
    leaves_before = forest.before(is_leaf)
    landmark_features = [is_title[headline]]
    for landmark in (headline, body):
        common_ancestor_depth = (
            forest.above((forest.index <= landmark) & (landmark < forest.stop)) - 1
        )
        landmark_features += [
            nodes.depth[landmark] - common_ancestor_depth,
            nodes.depth - common_ancestor_depth,
            leaves_before - leaves_before[landmark],
            link_leaves_before - link_leaves_before[landmark],
        ]
    return np.column_stack(
        [*subtree_features, *attribute_features, *sibling_features, *landmark_features]
    ).astype(float)
