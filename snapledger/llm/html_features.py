"""Language-independent DOM node features for main text extraction.

In feature names, *prose* is non-link text and *chrome* is an element whose tag or attributes mark it as boilerplate.
"""

import numpy as np

from snapledger.llm.html_tree import KINDS, ROLES, Forest
from snapledger.llm.tokens import lengths_to_offsets, parent_indices

_BOILERPLATE_ROLES = [role for role in ROLES if role not in ("content", "modifier")]
# Weight applied to non-link text, once per enclosing boilerplate element, when selecting a page's core content node.
_BOILERPLATE_DISCOUNT = 0.002


class _ForestIndex:
    """Vectorised aggregations and lookups over all trees in a forest."""

    def __init__(self, forest: Forest):
        self.parents = forest.parents
        self.ends = forest.ends
        self.nodes = np.arange(len(forest.parents))
        self._roots = forest.roots
        self._pages = parent_indices(np.append(self._roots, len(self.nodes)))
        self.root, self.is_child = self._roots[self._pages], self.parents != self.nodes

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer values over each node's subtree, including the node itself."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors that match the mask, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.ends[mask], minlength=len(mask) + 1)[:-1]
        )

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum values over each node's direct children."""
        return np.bincount(self.parents, values * self.is_child, len(self.nodes))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self that matches the mask, falling back to its root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node in its page, taking the first on ties."""
        is_max = scores == np.maximum.reduceat(scores, self._roots)[self._pages]
        return np.minimum.reduceat(
            np.where(is_max, self.nodes, len(scores)), self._roots
        )[self._pages]

    def holds(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Return whether each inner node is the corresponding outer node or one of its descendants."""
        return (outer <= inner) & (inner < self.ends[outer])

    def siblings(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's previous and next sibling, falling back to the node itself."""
        next_sibling = np.minimum(self.ends, len(self.nodes) - 1)
        has_next = self.is_child & (self.ends < self.ends[self.parents])
        prev_sibling = self.nodes.copy()
        prev_sibling[next_sibling[has_next]] = self.nodes[has_next]
        return prev_sibling, np.where(has_next, next_sibling, self.nodes)

    def sections(self, is_start: np.ndarray) -> np.ndarray:
        """Return the last section start among each node and its preceding siblings, falling back to its parent."""
        order = np.argsort(self.parents, kind="stable")
        last_start = order[
            np.maximum.accumulate(np.where(is_start[order], self.nodes, 0))
        ]
        starts = np.empty_like(order)
        starts[order] = last_start
        return np.where(
            is_start[starts] & (self.parents[starts] == self.parents),
            starts,
            self.parents,
        )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return a mapping from feature name to an array with one value per node."""
    index = _ForestIndex(forest)
    nodes = index.nodes
    parents = index.parents
    root = index.root
    is_kind = {name: forest.kinds == kind for kind, name in enumerate(KINDS)}
    has_role = {role: forest.roles >> bit & 1 == 1 for bit, role in enumerate(ROLES)}
    is_boilerplate = np.any([has_role[role] for role in _BOILERPLATE_ROLES], axis=0)
    is_article_or_main = is_kind["article"] | is_kind["main"]

    own_chars = np.fromiter(map(len, forest.texts), np.int64, len(nodes))
    own_non_link_chars = np.maximum(own_chars - forest.link_chars, 0)
    chars = index.below(own_chars)
    non_link_chars = index.below(own_non_link_chars)
    n_blocks = index.below(own_chars > 0)
    depth = index.above(index.is_child)
    boilerplate_depth = index.above(is_boilerplate)

    # A page's core is the element with the most non-link text in its children and grandchildren. Boilerplate enclosing
    # it (a form, a "with-sidebar" wrapper) carries no signal; "free prose" is non-link text outside all other boilerplate.
    weighted_chars = own_non_link_chars * _BOILERPLATE_DISCOUNT ** np.minimum(
        index.above(is_boilerplate & ~is_article_or_main & ~has_role["modifier"]), 50
    )
    content_score = index.of_children(
        weighted_chars + index.of_children(weighted_chars) / 2
    )
    core = index.best(content_score)
    off_core_boilerplate_depth = index.above(is_boilerplate & ~index.holds(nodes, core))
    content_chars = index.below(own_non_link_chars * (off_core_boilerplate_depth == 0))
    density_features = {
        "chars": chars,
        "blocks": n_blocks,
        "chars_per_block": _safe_ratio(chars, n_blocks),
        "chars_per_tag": _safe_ratio(chars, index.below(forest.inline_tags + 1)),
        "link_density": 1 - _safe_ratio(non_link_chars, chars),
        "linked_blocks": _safe_ratio(
            index.below(2 * own_non_link_chars < own_chars), n_blocks
        ),
        "marked_density": _safe_ratio(index.below(forest.marked_chars), chars),
        "controls_per_block": _safe_ratio(index.below(forest.controls), n_blocks),
        "share_of_prose": _safe_ratio(non_link_chars, non_link_chars[root]),
        "share_of_free_prose": _safe_ratio(content_chars, content_chars[root]),
    }

    # The article root ("story" in feature names) is the lowest common ancestor of the core and its nearest headline.
    shared_depth = index.above(index.holds(nodes, core))
    headline = index.best(
        is_kind["headline"] * (2 * shared_depth + (off_core_boilerplate_depth == 0))
    )
    contains_headline = index.holds(nodes, headline) & (headline != root)
    article_root = index.best(
        shared_depth
        * (index.holds(nodes, core) & (contains_headline | (headline == root)))
    )
    position_features = {
        "depth": depth,
        "depth_from_core": depth - depth[core],
        "steps_up_to_core": depth + 1 - shared_depth,
        "steps_down_to_core": shared_depth[core] - shared_depth,
        "side_of_core": np.sign(nodes - core)
        * ~index.holds(core, nodes)
        * ~index.holds(nodes, core),
        "side_of_headline": np.sign(nodes - headline) * (headline != root),
        "in_story": index.holds(article_root, nodes),
        "story_share": _safe_ratio(n_blocks[article_root], n_blocks[root]),
        "holds_headline": contains_headline,
        "holds_story_tag": index.below(is_article_or_main) > 0,
        "gathered": _safe_ratio(content_score, content_score[core]),
        "parent_gathered": _safe_ratio(content_score[parents], content_score[core]),
        "page_blocks": n_blocks[root],
        "page_free_prose": _safe_ratio(content_chars, non_link_chars)[root],
    }

    nearest_boilerplate = index.nearest(is_boilerplate)
    nearest_content = index.nearest(has_role["content"] & ~is_boilerplate)
    context_features = {
        "chrome_above": boilerplate_depth,
        "landmarks_above": index.above(is_kind["landmark"]),
        "content_below_chrome": np.sign(nearest_content - nearest_boilerplate),
        "chrome_is_story_tag": is_article_or_main[nearest_boilerplate],
        **{
            f"chrome_named_{role}": has_role[role][nearest_boilerplate]
            for role in ("content", "modifier", "header")
        },
        **{
            f"chrome_{name}": position_features[name][nearest_boilerplate]
            for name in ("holds_headline", "holds_story_tag")
        },
        "chrome_holds_core": index.holds(nearest_boilerplate, core),
        "chrome_blocks": n_blocks[nearest_boilerplate],
        "chrome_share_of_prose": density_features["share_of_prose"][
            nearest_boilerplate
        ],
        "chrome_off_core": off_core_boilerplate_depth,
        "in_article_of_core": index.above(
            is_kind["article"] & index.holds(nodes, core)
        ),
        "plain_chrome_above": index.above(
            is_boilerplate & ~contains_headline & ~has_role["modifier"]
        ),
        **{f"in_{role}": index.above(has_role[role]) for role in ROLES},
        **{
            f"in_{kind}_tag": index.above(is_kind[kind])
            for kind in ("article", "main", "list", "table", "figure")
        },
    }
    for name, mask in (
        ("article", is_kind["article"]),
        ("content", has_role["content"] & ~is_boilerplate),
    ):
        is_inside = index.above(mask) > 0
        fraction_inside = _safe_ratio(
            index.below(
                own_non_link_chars * (is_inside & (off_core_boilerplate_depth == 0))
            ),
            content_chars,
        )[root]
        context_features[f"prose_in_{name}_elsewhere"] = fraction_inside * (
            ~is_inside & (index.below(mask) == 0)
        )

    prev_sibling, next_sibling = index.siblings()
    n_siblings = index.of_children(chars > 0)[parents]
    matches_prev = (
        (forest.kinds == forest.kinds[prev_sibling])
        & (n_blocks == n_blocks[prev_sibling])
        & (prev_sibling != nodes)
    )
    neighbour_features = {
        "siblings": n_siblings,
        "alike_siblings": _safe_ratio(
            index.of_children(matches_prev)[parents], n_siblings
        ),
        "paragraph_siblings": _safe_ratio(
            index.of_children(is_kind["paragraph"])[parents], n_siblings
        ),
        "repeated_above": index.above(
            (matches_prev | matches_prev[next_sibling]) & (n_blocks > 1)
        ),
        "share_of_parent": _safe_ratio(chars, chars[parents]),
        "place_in_parent": _safe_ratio(nodes - parents, index.ends[parents] - parents),
        "is_first": prev_sibling == nodes,
        "is_last": next_sibling == nodes,
        "precedes_comments": has_role["comments"][next_sibling],
    }
    # A heading should be kept or dropped with its section: the following siblings, up to the next heading.
    is_heading = is_kind["heading"] | is_kind["headline"]
    section = index.sections(is_heading)
    for name, values in (("chars", chars), ("free_prose", content_chars)):
        neighbour_features[f"introduced_{name}"] = (
            np.bincount(section, values * ~is_heading, len(nodes)) * is_heading
        )
    section_content_ratio = _safe_ratio(
        neighbour_features["introduced_free_prose"],
        neighbour_features["introduced_chars"],
    )
    neighbour_features["introduced_chrome"] = (
        (1 - section_content_ratio)
        * (neighbour_features["introduced_chars"] > 0)
        * is_kind["heading"]
    )
    # A heading or caption belongs to its nearest multi-block container ("unit" in feature names).
    container = index.nearest(n_blocks > 1)
    neighbours = {
        "unit": container,
        "outer": index.nearest(n_blocks > 1)[parents[container]],
        "before": prev_sibling,
        "after": next_sibling,
    }
    for relation, neighbour in neighbours.items():
        for name in (
            "chars_per_block",
            "link_density",
            "linked_blocks",
            "controls_per_block",
            "share_of_prose",
        ):
            neighbour_features[f"{relation}_{name}"] = density_features[name][neighbour]

    markup_features = {f"is_{kind}": mask for kind, mask in is_kind.items()} | {
        f"named_{role}": has_role[role] for role in ROLES
    }
    return (
        markup_features
        | density_features
        | position_features
        | context_features
        | neighbour_features
    )
