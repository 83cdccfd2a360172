"""Parse web pages into trees of block elements, with roles inferred from each element's tag and attributes."""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

import numpy as np

# Keywords found in tag names, classes, ids and roles, grouped by the page section they usually indicate.
ROLE_WORDS = {
    "content": "article blog body content entry main news post prose story text",
    "menu": "breadcrumb crumbs links menu nav navbar navigation pager pagination skip subnav toolbar topnav",
    "header": "branding head header logo masthead top topbar",
    "footer": "bottom colophon contentinfo copyright foot footer imprint legal",
    "sidebar": "aside complementary rail secondary side sidebar widget",
    "notice": "alert consent cookie dialog disclaimer gdpr modal notice notification overlay paywall popup privacy",
    "advert": "ad adbox ads adsbygoogle adslot adunit adv advert banner commercial promo sponsor",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comments": "comment discussion feedback reactions replies reply respond responses reviews thread",
    "related": "follow more popular recommend related share sharing social tags teaser trending",
    # Modifiers, as in "has-sidebar", signal that the other keywords do not describe the element itself.
    "modifier": "category closed enabled has layout no open tag with without",
}
ROLES = tuple(ROLE_WORDS)

# Block-level tags, grouped by node kind. A text run with sibling blocks becomes a node of kind "text".
KIND_TAGS = {
    "text": "",
    "division": "address center details div fieldset hgroup legend section summary",
    "paragraph": "p",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dir dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "td th",
    "quotation": "blockquote pre",
    "figure": "caption figcaption figure",
    "article": "article",
    "main": "main",
    "landmark": "aside dialog footer form header menu nav search",
}
KINDS = tuple(KIND_TAGS)

_KIND_OF_TAG = {
    tag: kind for kind, tags in enumerate(KIND_TAGS.values()) for tag in tags.split()
}
_ROLE_PATTERNS = [
    # Longer keywords also match as a prefix or suffix, as in "commentlist" and "mainmenu".
    re.compile(
        "|".join(
            rf"\b{word}|{word}\b" if len(word) > 4 or word == "menu" else rf"\b{word}\b"
            for word in words
        )
    )
    for words in map(str.split, ROLE_WORDS.values())
]
_NAME_SEPARATOR = re.compile(r"[^A-Za-z]+|(?<=[a-z])(?=[A-Z])")
_NAMING_ATTRIBUTES = {"class", "id", "role", "itemprop", "aria-label"}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Common CSS classes that hide an element, and the responsive classes that make it visible again.
_HIDDEN_CLASSES = {
    "d-none",
    "hidden",
    "is-hidden",
    "screen-reader-text",
    "sr-only",
    "visually-hidden",
}
_VISIBLE_CLASS_PATTERN = re.compile(
    r"\bd-(?:sm|md|lg|xl|xxl)-|:(?:block|contents|flex|grid|inline|not-sr-only|table)"
)
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{1000,};?")

_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
_NON_TEXT_TAGS = _FORM_CONTROL_TAGS | {
    "audio",
    "canvas",
    "datalist",
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "object",
    "script",
    "style",
    "svg",
    "template",
    "title",
    "video",
}
_DOCUMENT_TAGS = {"html", "head", "body"}
# Maps a start tag to (tags it implicitly closes, scope tags that prevent this when opened inside them).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
}
_HEADING_TAGS = {"h1", *KIND_TAGS["heading"].split()}
_BOILERPLATE_BITS = sum(
    1 << bit for bit, role in enumerate(ROLES) if role not in ("content", "modifier")
)
_ADVERT_BIT = 1 << ROLES.index("advert")
_NO_POSITION = 1 << 62


@dataclass(frozen=True)
class Forest:
    """Nodes of a batch of pages in document order; the descendants of node ``v`` are ``v + 1`` to ``ends[v] - 1``.

    Each page has a root, which is its own parent. Only leaves have text, and a node's counts exclude its descendants.
    """

    texts: list[str]
    parents: np.ndarray
    ends: np.ndarray
    kinds: np.ndarray
    roles: np.ndarray
    """Bit ``i`` is set if the node's tag or attributes contain a keyword for ``ROLES[i]``."""
    link_chars: np.ndarray
    marked_chars: np.ndarray
    """Number of characters inside inline elements that have a boilerplate role."""
    inline_tags: np.ndarray
    controls: np.ndarray
    inserts: dict[int, str]
    """Maps each inline advert node to the full text of its original run. Inline adverts are extracted into a separate
    node that directly follows the node for the rest of the run."""

    @classmethod
    def parse(cls, pages: Iterable[str]) -> "Forest":
        """Parse pages leniently, much like a browser: tolerate malformed markup and infer missing end tags."""
        builder = _TreeBuilder()
        for html in pages:
            builder.read(html)
        return cls(
            builder.texts,
            *np.array(builder.nodes, np.int64).reshape(-1, _N_FIELDS).T,
            builder.inserts,
        )

    @property
    def roots(self) -> np.ndarray:
        """The index of each page's root node."""
        return np.flatnonzero(self.parents == np.arange(len(self.parents)))


def _may_be_block(tag: str) -> bool:
    """Check for a custom element or ``ins`` (used by ad networks), which count as blocks when they have a role."""
    return "-" in tag or tag == "ins"


def _is_hidden_by_class(classes: str) -> bool:
    return not _HIDDEN_CLASSES.isdisjoint(
        classes.split()
    ) and not _VISIBLE_CLASS_PATTERN.search(classes)


def _join_normalised_text(parts: Iterable[str]) -> str:
    return " ".join("".join(parts).split())


def _sanitise_html(html: str) -> str:
    """Neutralise input that breaks the parser: overlong character references and marked sections (comments in HTML)."""
    cleaned = html.removeprefix("\N{BYTE ORDER MARK}").replace("<![", "<! [")
    return _OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", cleaned)


_N_FIELDS = 8
_PARENT, _END, _KIND, _ROLES, _LINK_CHARS, _MARKED_CHARS, _INLINE_TAGS, _N_CONTROLS = (
    range(_N_FIELDS)
)


class _TreeBuilder(HTMLParser):
    """Build trees using a stack of open elements. Each step takes constant time, even on deep or malformed pages."""

    def __init__(self):
        super().__init__()
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self.inserts: dict[int, str] = {}
        self._known_names: dict[str, int] = {}

    def read(self, html: str) -> None:
        self.reset()
        self._open, self._places = [""], defaultdict(list, {"": [0]})
        self._blocks = [(0, self._add_node(len(self.nodes), _KIND_OF_TAG["div"], 0))]
        # Stack depths at which text becomes hidden, linked, marked as boilerplate, or marked as an advert.
        self._hidden_from = self._linked_from = self._marked_from = (
            self._advert_from
        ) = _NO_POSITION
        self._start_run()
        # Flush buffered text with a trailing space, since closing the parser would emit a truncated tag as text.
        self.feed(f"{_sanitise_html(html)} ")
        self._close_from(0)

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in _DOCUMENT_TAGS:
            return
        kind = _KIND_OF_TAG.get(tag)
        names = [tag] if kind or "-" in tag else []
        is_hidden = tag in _NON_TEXT_TAGS
        for name, value in attributes:
            # A heading's id is an anchor derived from its text, so it does not indicate a role.
            if (
                value
                and name in _NAMING_ATTRIBUTES
                and not (name == "id" and tag in _HEADING_TAGS)
            ):
                names.append(value)
                is_hidden = is_hidden or (
                    name == "class" and _is_hidden_by_class(value)
                )
            elif name == "hidden" or (
                value and name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                is_hidden = True
            elif name == "aria-hidden" and value == "true" and not _may_be_block(tag):
                # Hide inline icons and duplicate text. Only flag a block, as it may be the whole page behind a dialog.
                is_hidden = is_hidden or not kind
                names.append("overlay")
        roles = self._roles_of(" ".join(names))
        if roles and _may_be_block(tag):
            kind = _KIND_OF_TAG["div"]
        if kind:
            self._imply_ends(tag)
        elif tag == "a" and self._place("a") > self._blocks[-1][0]:
            self._close_from(self._place("a"))

        depth = len(self._open)
        if depth < self._hidden_from:
            if kind and not is_hidden:
                self._end_run()
                self._blocks.append(
                    (depth, self._add_node(self._blocks[-1][1], kind, roles))
                )
            else:
                self._start_inline(tag)
        if tag not in _VOID_TAGS:
            self._open.append(tag)
            self._places[tag].append(depth)
            if is_hidden:
                self._hidden_from = min(self._hidden_from, depth)
            if tag == "a" and any(name == "href" for name, _ in attributes):
                self._linked_from = depth
            if not kind and roles & _BOILERPLATE_BITS:
                self._marked_from = min(self._marked_from, depth)
            if not kind and roles & _ADVERT_BIT:
                self._advert_from = min(self._advert_from, depth)

    def handle_endtag(self, tag: str) -> None:
        block_depth = self._blocks[-1][0]
        depth = (
            block_depth
            if tag in _HEADING_TAGS and self._open[block_depth] in _HEADING_TAGS
            else self._place(tag)
        )
        if tag == "a":
            self._linked_from = _NO_POSITION
        # An inline end tag never closes a block.
        if depth >= block_depth or (
            depth > 0 and (tag in _KIND_OF_TAG or _may_be_block(tag))
        ):
            self._close_from(depth)
        elif tag == "p" and self._hidden_from == _NO_POSITION:
            self._end_run()

    def handle_data(self, data: str) -> None:
        if self._hidden_from == _NO_POSITION:
            self._run.append(data)
            self._follows_break = self._follows_break and data.isspace()
            if self._linked_from != _NO_POSITION:
                self._run_counts[_LINK_CHARS] += len(data.strip())
            if self._marked_from != _NO_POSITION:
                self._run_counts[_MARKED_CHARS] += len(data.strip())
            if self._advert_from != _NO_POSITION:
                self._advert_parts[len(self._run) - 1] = (
                    self._linked_from != _NO_POSITION
                )

    def _start_inline(self, tag: str) -> None:
        """Count an inline tag. A single ``br`` is whitespace; an ``hr`` or two consecutive ``br`` tags end the run."""
        self._run_counts[
            _N_CONTROLS if tag in _FORM_CONTROL_TAGS else _INLINE_TAGS
        ] += 1
        if tag == "hr" or (tag == "br" and self._follows_break):
            self._end_run()
        elif tag == "br":
            self._run.append(" ")
            self._follows_break = True

    def _imply_ends(self, tag: str) -> None:
        tags_to_close, scope_tags = _IMPLIED_END_TAGS.get(tag, ((), ()))
        if tags_to_close and (depth := max(map(self._place, tags_to_close))) > max(
            map(self._place, scope_tags)
        ):
            self._close_from(depth)
        block_depth = self._blocks[-1][0]
        if tag in _HEADING_TAGS and self._open[block_depth] in _HEADING_TAGS:
            self._close_from(block_depth)
        elif (
            depth := self._place("p")
        ) > 0 and not depth < self._hidden_from < _NO_POSITION:
            self._close_from(depth)

    def _place(self, tag: str) -> int:
        """Return the stack depth of the innermost open element with this tag, or -1 if there is none."""
        depths = self._places.get(tag)
        return depths[-1] if depths else -1

    def _close_from(self, depth: int) -> None:
        while self._blocks and self._blocks[-1][0] >= depth:
            self._end_run(is_last=True)
            self.nodes[self._blocks.pop()[1]][_END] = len(self.nodes)
        while len(self._open) > depth:
            self._places[self._open.pop()].pop()
        if self._hidden_from >= depth:
            self._hidden_from = _NO_POSITION
        if self._linked_from >= depth:
            self._linked_from = _NO_POSITION
        if self._marked_from >= depth:
            self._marked_from = _NO_POSITION
        if self._advert_from >= depth:
            self._advert_from = _NO_POSITION

    def _start_run(self) -> None:
        self._run, self._run_counts, self._follows_break = [], [0] * _N_FIELDS, False
        # Maps the index of each advert fragment in the run to whether it is link text.
        self._advert_parts: dict[int, bool] = {}

    def _end_run(self, is_last: bool = False) -> None:
        """Flush buffered text to the open block if it is the block's only content, otherwise to a new text node."""
        if self._run or any(self._run_counts):
            node = self._blocks[-1][1]
            text = _join_normalised_text(self._run)
            if self._advert_parts and (text_node := self._lift_advert(text)):
                node = text_node
            elif text:
                if not is_last or node != len(self.nodes) - 1:
                    node = self._add_node(node, KINDS.index("text"), 0)
                self.texts[node] = text
            for field in (_LINK_CHARS, _MARKED_CHARS, _INLINE_TAGS, _N_CONTROLS):
                self.nodes[node][field] += self._run_counts[field]
            self._start_run()

    def _lift_advert(self, full_text: str) -> int | None:
        """Split the run into a text node and an advert node. Return the text node, or None if either would be empty."""
        ad_parts = self._advert_parts
        block = self._blocks[-1][1]
        ad_text = _join_normalised_text(self._run[index] for index in ad_parts)
        text = _join_normalised_text(
            part for index, part in enumerate(self._run) if index not in ad_parts
        )
        if not (ad_text and text):
            return None
        text_node, ad_node = (
            self._add_node(block, KINDS.index("text"), roles)
            for roles in (0, _ADVERT_BIT)
        )
        self.texts[text_node], self.texts[ad_node], self.inserts[ad_node] = (
            text,
            ad_text,
            full_text,
        )
        lengths = [
            (len(self._run[index].strip()), is_link)
            for index, is_link in ad_parts.items()
        ]
        self.nodes[ad_node][_LINK_CHARS] = sum(
            length for length, is_link in lengths if is_link
        )
        self._run_counts[_LINK_CHARS] -= self.nodes[ad_node][_LINK_CHARS]
        self._run_counts[_MARKED_CHARS] -= sum(length for length, _ in lengths)
        return text_node

    def _add_node(self, parent: int, kind: int, roles: int) -> int:
        self.nodes.append([parent, len(self.nodes) + 1, kind, roles, 0, 0, 0, 0])
        self.texts.append("")
        return len(self.nodes) - 1

    def _roles_of(self, names: str) -> int:
        if (roles := self._known_names.get(names)) is None:
            words = _NAME_SEPARATOR.sub(" ", names).lower()
            roles = sum(
                1 << bit
                for bit, pattern in enumerate(_ROLE_PATTERNS)
                if pattern.search(words)
            )
            self._known_names[names] = roles
        return roles
