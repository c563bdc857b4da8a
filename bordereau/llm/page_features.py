"""Per-node features for the tree model: tag, class/id/role names, text and layout position."""

import re
from collections.abc import Callable, Sequence
from itertools import chain
from operator import attrgetter

import numpy as np

from bordereau.llm.dom import HEADING_TAGS, TEXT, Node
from bordereau.llm.ragged import lengths_to_offsets
from bordereau.llm.tree_model import Forest, ObservedForest

# Tags grouped by semantic role. Each group has its own weight and its own edge potentials.
_TAG_GROUPS = {
    "box": [],
    "text": [TEXT],
    "paragraph": ["p", "pre", "blockquote", "figcaption", "caption"],
    "title": HEADING_TAGS[:1],
    "heading": HEADING_TAGS[1:],
    "list": ["ul", "ol", "dl", "table", "figure"],
    "item": ["li", "dt", "dd", "tr", "td", "th"],
    "article": ["article"],
    "main": ["main"],
    "header": ["header", "hgroup"],
    "margin": ["nav", "aside", "footer", "menu", "dialog", "search", "address"],
    "form": ["form", "fieldset"],
}
KINDS = {name: index for index, name in enumerate(_TAG_GROUPS)}
_TAG_TO_KIND = {tag: KINDS[name] for name, tags in _TAG_GROUPS.items() for tag in tags}

# Common class, id and role keywords that indicate main content or boilerplate.
CONTENT_WORDS = "article blog body content entry main post prose story text".split()
BOILERPLATE_WORDS = (
    """ad ads advert advertisement advertising alert aside banner bottom breadcrumb
    breadcrumbs byline comment comments complementary consent contentinfo cookie cookies copyright
    discussion disclaimer foot footer gdpr legal login masthead menu meta modal nav navbar
    navigation newsletter notice pager pagination popup promo rail recommended related replies reply
    respond responses search share sharing side sidebar signup social sponsor sponsored subscribe
    tags teaser toolbar topbar trending widget""".split()
)
_HEADER_WORDS = ["head", "header", "top"]

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


def extract_features(pages: Sequence[list[Node]]) -> ObservedForest:
    """Build the tree model's input from the concatenated nodes of one or more pages."""
    layout = _LayoutFeatures(pages)
    features = [
        *layout.is_a.values(),
        *layout.content_features(),
        *layout.place_features(),
    ]
    return ObservedForest(layout.forest, np.array(features, float).T, layout.kind)


class _LayoutFeatures:
    """Layout features for a batch of pages, stored as arrays with one entry per node."""

    def __init__(self, pages: Sequence[list[Node]]):
        self.nodes = list(chain.from_iterable(pages))
        sizes = [len(page) for page in pages]
        depth = self._each(attrgetter("depth"))
        parent = self._each(attrgetter("parent"))
        page_offsets = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        self.forest = forest = Forest(
            np.where(depth > 0, parent + page_offsets, -1), depth
        )

        hints = {
            names: _name_hints(names) for names in {node.names for node in self.nodes}
        }
        self.named_content, named_boilerplate, named_header = self._each(
            lambda n: hints[n.names]
        ).T
        self.kind = self._each(lambda node: _TAG_TO_KIND.get(node.tag, KINDS["box"]))
        self.kind[named_header & (self.kind == KINDS["box"])] = KINDS["header"]
        self.is_a = is_a = {
            name: self.kind == kind_id for name, kind_id in KINDS.items()
        }

        self.own_chars = self._each(lambda node: len(node.text))
        self.own_link_chars = self._each(attrgetter("link_chars"))
        self.unlinked = forest.subtree_sums(self.own_chars - self.own_link_chars)
        self.page_share = (
            self.unlinked / np.maximum(self.unlinked[forest.roots], 1)[forest.tree]
        )
        self.holds_title = self._holds(is_a["title"] & (self.unlinked > 0))
        self.in_article = self._within(is_a["article"] | is_a["main"])

        # An article's wrapper is not boilerplate, even if it is a form or is named "has-sidebar".
        is_wrapper = self._holds(is_a["main"] | is_a["article"] & self.holds_title)
        is_wrapper |= (self.page_share > 0.5) & self.holds_title
        is_wrapper |= (self.page_share > 0.99) & self._holds(is_a["paragraph"])
        is_site_header = (
            is_a["header"] & ~self.in_article & ~self._within(self.named_content)
        )
        has_boilerplate_markup = named_boilerplate | is_a["margin"] | is_a["form"]
        self.is_clutter = has_boilerplate_markup & ~is_wrapper | is_site_header
        self.in_clutter = self._within(self.is_clutter)

    def content_features(self) -> list[np.ndarray]:
        """Return features of each node's non-boilerplate text and its own and ancestor markup."""
        chars = self.forest.subtree_sums(self.own_chars * ~self.in_clutter)
        link_chars = self.forest.subtree_sums(self.own_link_chars * ~self.in_clutter)
        return [
            link_chars / np.maximum(chars, 1),
            link_chars == chars,
            self._each(lambda node: node.text.endswith((".", "!", "?", "。"))),
            self.named_content & ~self.in_clutter,
            self.is_clutter,
            self.in_clutter,
            self.in_article & ~self.in_clutter,
            self.holds_title,
        ]

    def place_features(self) -> list[np.ndarray]:
        """Return position features relative to the core (top-scoring) container and its article."""
        is_a, core = self.is_a, self._richest_container()
        indices = np.arange(len(core))
        is_core = indices == core
        contains_core = self._holds(is_core)
        in_core = self._within(is_core)
        matches_core = np.fromiter(
            map(_are_similar_siblings, self.nodes, (self.nodes[i] for i in core)), bool
        )
        is_section = matches_core & self._within(self.named_content | self.in_article)
        in_story = self._within(
            self._story(contains_core, in_core | (indices < core)) | is_section
        )
        beside_core = contains_core[self.forest.parent] & ~contains_core & ~in_core
        has_copyright = self._holds(self._each(lambda node: "©" in node.text))
        return [
            contains_core,
            in_core & ~self.in_clutter,
            in_story & ~self.in_clutter,
            in_story & self.holds_title,
            in_story & ~in_core & self._within(self.named_content | self.in_article),
            in_story & ~contains_core & is_a["box"],
            ~in_story & ~contains_core,
            self._within(matches_core & ~is_core) & ~self.in_clutter,
            beside_core & (indices < core),
            beside_core & (indices > core),
            beside_core & (indices < core) & (is_a["title"] | is_a["heading"]),
            np.log1p(self.unlinked) / 5 * (in_story & ~in_core),
            has_copyright & ~contains_core & ~in_core,
            self._holds(self._each(attrgetter("controls"))) & ~contains_core,
        ]

    def _richest_container(self) -> np.ndarray:
        """Return, per node, the index of its page's top container, scored by direct child text."""
        is_a, forest = self.is_a, self.forest
        is_text = is_a["text"] | is_a["paragraph"] | is_a["title"] | is_a["heading"]
        text_score = np.bincount(
            forest.parent[is_text], np.sqrt(self.unlinked[is_text]), len(is_text)
        )
        boost = (1 + 2 * self.holds_title) * (
            1 + self.named_content + 3 * self.in_article
        )
        scores = text_score * boost * ~is_text / (1 + 999 * self.in_clutter)
        return self._best_of_page(scores)

    def _story(self, contains_core: np.ndarray, up_to_core: np.ndarray) -> np.ndarray:
        """Mark the lowest common ancestor of the core container and a title before or inside it."""
        is_title = (
            self.is_a["title"] & (self.unlinked > 0) & up_to_core & ~self.in_clutter
        )
        is_candidate = contains_core & (self._holds(is_title) | self.is_a["article"])
        indices = np.arange(len(contains_core))
        return indices == self._best_of_page(
            contains_core * (indices + 1) + is_candidate * len(indices)
        )

    def _best_of_page(self, scores: np.ndarray) -> np.ndarray:
        return np.lexsort((-scores, self.forest.tree))[self.forest.roots][
            self.forest.tree
        ]

    def _holds(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.subtree_sums(mask) > 0

    def _within(self, mask: np.ndarray) -> np.ndarray:
        return self.forest.path_sums(mask) > 0

    def _each(self, getter: Callable[[Node], object]) -> np.ndarray:
        return np.array([getter(node) for node in self.nodes])


def _name_hints(names: str) -> list[bool]:
    """Return whether an element's names contain content, boilerplate and header keywords."""
    words = {word.lower() for word in _NAME_WORD.findall(names)}
    return [
        not words.isdisjoint(hints)
        for hints in (CONTENT_WORDS, BOILERPLATE_WORDS, _HEADER_WORDS)
    ]


def _are_similar_siblings(one: Node, other: Node) -> bool:
    return (
        one.parent == other.parent and one.tag == other.tag and one.names == other.names
    )
