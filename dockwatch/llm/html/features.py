"""Batch page trees into a forest and extract per-node features for the content model."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from dockwatch.llm.arrays import lengths_to_offsets
from dockwatch.llm.html.tree import NODE_TYPES, Page

_NODE_TYPE_IDS = {name: type_id for type_id, name in enumerate(NODE_TYPES)}
_SENTENCE_ENDS = tuple('.!?…"”»。')


class Forest:
    """A batch of page trees stored in flat arrays for vectorized level-order traversal."""

    def __init__(self, pages: Sequence[Page]) -> None:
        def concat_field(name: str) -> list:
            return list(chain.from_iterable(getattr(page, name) for page in pages))

        sizes = [len(page.parents) for page in pages]
        self.offsets = lengths_to_offsets(sizes)
        self.texts = concat_field("texts")
        self.roots = np.repeat(self.offsets[:-1], sizes)
        self.parents = np.array(concat_field("parents")) + self.roots
        self.types = np.array([_NODE_TYPE_IDS[name] for name in concat_field("types")])
        self.is_text = self.has_type("text")
        depths = np.array(concat_field("depths"))
        self.levels = np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))[:-1]
        )[1:]
        self.features = _build_features(
            self,
            np.array(concat_field("link_chars")),
            np.array(concat_field("named_article")),
        )

    def has_type(self, *names: str) -> np.ndarray:
        """Return a mask of the nodes that have any of the given types."""
        return np.isin(self.types, [_NODE_TYPE_IDS[name] for name in names])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        sums = values.astype(np.float64)
        for nodes in reversed(self.levels):
            np.add.at(sums, self.parents[nodes], sums[nodes])
        return sums

    def shares(self, values: np.ndarray) -> np.ndarray:
        """Return each subtree's sum as a fraction of its page's total."""
        sums = self.sums(values)
        return sums / np.maximum(sums[self.roots], 1)

    def within(self, mask: np.ndarray) -> np.ndarray:
        """Return a mask of the selected nodes and all their descendants."""
        subtree_mask = mask.copy()
        for nodes in self.levels:
            subtree_mask[nodes] |= subtree_mask[self.parents[nodes]]
        return subtree_mask

    def within_deepest(self, mask: np.ndarray) -> np.ndarray:
        """Apply :meth:`within` to the selected nodes that have no selected descendant."""
        return self.within(mask & (self.sums(mask) == 1))


def _find_page_wrappers(
    forest: Forest, prose_chars: np.ndarray, is_article: np.ndarray
) -> np.ndarray:
    """Return a mask of the nodes that appear to wrap the whole page.

    Some sites wrap the page in a form or an element named after its sidebar, which looks like boilerplate.
    """
    share = forest.shares(prose_chars)
    headline_share = forest.shares(
        prose_chars * forest.within(forest.has_type("headline"))
    )
    is_untitled_candidate = (headline_share[forest.roots] == 0) & (
        forest.has_type("form") | (forest.sums(is_article) > 0)
    )
    return (share > 0.5) & (headline_share > 0.5) | (
        share > 0.97
    ) & is_untitled_candidate


def _build_features(
    forest: Forest, link_chars: np.ndarray, named_article: np.ndarray
) -> np.ndarray:
    """Build the feature matrix, with one row per node.

    *Candidate* text is non-link text outside headers and boilerplate. The model weights three heuristics
    for locating the article: the region *declared* by the markup, the *core* subtree containing most of
    the candidate text, and the *story* subtree around a headline.
    """
    char_counts = np.fromiter(map(len, forest.texts), np.int64)
    prose_chars = char_counts - link_chars
    link_density = forest.sums(link_chars) / np.maximum(forest.sums(char_counts), 1)
    is_boilerplate = forest.has_type("furniture", "furniture_word", "form")
    is_article = forest.has_type("article", "main") | named_article & ~is_boilerplate
    is_wrapper = is_boilerplate & _find_page_wrappers(forest, prose_chars, is_article)
    non_boilerplate = ~forest.within(is_boilerplate & ~is_wrapper)
    in_header, in_headline = (
        forest.within(forest.has_type(name)) for name in ("header", "headline")
    )
    candidate_chars = prose_chars * (non_boilerplate & ~in_header)
    text_share = forest.shares(candidate_chars)

    is_declared = is_article & non_boilerplate & (text_share > 0.2)
    in_declared = forest.within(is_declared)
    in_article = forest.within(is_declared & forest.has_type("article"))
    outside_declared = (
        forest.sums(is_declared & (text_share > 0.4))[forest.roots] > 0
    ) & ~in_declared
    is_root = forest.parents == np.arange(len(char_counts))
    in_core = forest.within_deepest(
        is_root | (text_share > 0.6) & (forest.sums(candidate_chars > 0) > 1)
    )
    has_story = (forest.sums(candidate_chars * in_headline) > 0) & (
        forest.shares(candidate_chars * ~in_headline) > 0.1
    )
    in_story = forest.within_deepest(has_story) | in_article
    in_paragraph = forest.has_type("paragraph")[forest.parents]
    is_bare_text = ~forest.has_type("headline", "heading", "paragraph", "list")[
        forest.parents
    ]

    text_features = {
        "length": np.log1p(char_counts) / 5,
        "short": char_counts < 25,
        "ends a sentence": np.fromiter(
            (text.endswith(_SENTENCE_ENDS) for text in forest.texts), bool
        ),
        "links": link_density,
        "only links": (link_density > 0.9) & ~in_paragraph,
        "links in a paragraph of the story": link_density * (in_paragraph & in_story),
        "share": text_share,
        "share at the top level": text_share * is_root[forest.parents],
        "in furniture": ~non_boilerplate,
        "headline": in_headline,
        "in a header": in_header & ~in_headline,
        "in the page's header": in_header & ~in_declared,
        "in the declared article": in_declared & non_boilerplate,
        "in an article element": in_article & non_boilerplate,
        "beside the declared article": outside_declared,
        "in the core": in_core & non_boilerplate,
        "in the core of a plain page": in_core
        & non_boilerplate
        & ~has_story[forest.roots]
        & ~outside_declared,
        "on a page of nothing but prose": forest.sums(char_counts - candidate_chars)[
            forest.roots
        ]
        == 0,
        "bare and beside the core": is_bare_text & ~in_core & ~in_declared,
        "in the story": in_story & non_boilerplate,
        "paragraph of the story": in_paragraph
        & in_story
        & non_boilerplate
        & ~in_header,
        "beside the story": has_story[forest.roots]
        & ~in_story
        & ~forest.within(is_declared & ~has_story),
    }
    element_features = [
        link_density * (forest.sums(forest.is_text) > 1),
        text_share,
        is_article & non_boilerplate,
        is_wrapper,
    ]
    return np.column_stack(
        [
            np.eye(len(NODE_TYPES))[forest.types],
            np.column_stack(list(text_features.values())) * forest.is_text[:, None],
            np.column_stack(element_features) * ~forest.is_text[:, None],
        ]
    )
