"""Parse real-world HTML into a tree of the page's visible content.

Omitted tags are inferred and unmatched tags are ignored, much as in a browser. Hidden content is
dropped during parsing, so a renderer can emit the whole tree. Runtime is linear in the page length.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("dir menu ol ul")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("tbody tfoot thead")
PREFORMATTED = _tag_set("listing pre textarea xmp")
PARAGRAPHS = (
    HEADINGS | LISTS | _tag_set("blockquote dl figure hr listing p pre table xmp")
)
BLOCKS = PARAGRAPHS | _tag_set(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer "
    "form header hgroup legend li main nav search section summary"
)
_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_UNRENDERED_TAGS = _RAW_TEXT_TAGS - PREFORMATTED | _tag_set(
    "audio canvas datalist defs desc rp template video"
)
_FOREIGN_TAGS = _tag_set("math svg")
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("caption colgroup tr")
_TABLE_SCOPE = _tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("button caption object")

# Maps a start tag to (open tags it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "li": (_tag_set("li"), _SCOPE | LISTS),
    "a": (_tag_set("a"), _SCOPE | BLOCKS),
    "option": (_tag_set("option"), _SCOPE),
    "optgroup": (_tag_set("optgroup"), _SCOPE),
    "tr": (_tag_set("caption colgroup tr"), _TABLE_SCOPE),
    **dict.fromkeys(("dd", "dt"), (_tag_set("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("rp", "rt"), (_tag_set("rp rt"), _SCOPE | {"ruby"})),
    **dict.fromkeys(CELLS, (CELLS, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS, (ROW_GROUPS | {"caption", "colgroup"}, _TABLE_SCOPE)),
    **dict.fromkeys(HEADINGS, (HEADINGS, _SCOPE)),
}

# As in browsers, elements beyond this depth are kept but flattened into siblings.
_MAX_DEPTH = 128

_MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_STYLE_PATTERN = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]+)"
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.I | re.A) for tag in _RAW_TEXT_TAGS
}
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*+([0-9]{0,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML element.

    ``attributes`` also holds the inline style's ``display``, ``visibility`` and ``white-space``.
    """

    tag: str
    attributes: dict[str, str]
    is_displayed: bool = True
    is_visible: bool = True
    children: list[Element | str] = field(default_factory=list)


def parse_visible_tree(html: str) -> Element:
    """Return the root of the page's visible element tree, with character references decoded."""
    builder = _TreeBuilder()
    position = 0
    while markup := _MARKUP_PATTERN.search(html, position):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        is_end_tag, tag, raw_attributes = markup.groups()
        if is_end_tag:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), raw_attributes)
            if end_pattern := _RAW_TEXT_END_PATTERNS.get(builder.current.tag):
                position = end_pattern.search(html, position).start()
                builder.add_text(html[markup.end() : position])
    builder.add_text(html[position:])
    return builder.root


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    if not raw_attributes:
        return {}
    pairs = [
        (name.lower(), "".join(value))
        for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    ]
    attributes = dict(reversed(pairs))
    return attributes | dict(
        _STYLE_PATTERN.findall(attributes.get("style", "").lower())
    )


class _TreeBuilder:
    def __init__(self):
        self.root = self.current = Element("body", {})
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if self.current.is_visible and self._displays(""):
            if "&" in text:
                # Shorten long numeric references: int() rejects strings with thousands of digits.
                text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#0\1", text))
            self._append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        # Head content is never rendered, so these three wrapper elements can be left implicit.
        if tag in ("html", "head", "body"):
            return
        if tag in _TABLE_PARTS and "table" not in self._depths:
            self.start("table")
        if tag in BLOCKS:
            self._close({"p"}, _SCOPE)
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in CELLS and self._innermost({"tr"}) < self._innermost({"table"}):
            self.start("tr")

        element = self._styled(tag, _parse_attributes(raw_attributes))
        if element.is_displayed:
            self._append(element)
        is_self_closing = raw_attributes.endswith("/") and (
            tag in _FOREIGN_TAGS or self._innermost(_FOREIGN_TAGS)
        )
        if tag not in _VOID_TAGS and not is_self_closing:
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            self.current = element

    def end(self, tag: str) -> None:
        if tag == self.current.tag and self.current is not self.root:
            self._pop()
        elif tag == "br":
            self.start("br")
        elif tag == "template":
            self._close({tag}, frozenset())
        elif tag in _TABLE_PARTS or tag == "table":
            self._close({tag}, _TABLE_SCOPE)
        elif tag in HEADINGS or tag in ("li", "dd", "dt"):
            self._close(*_IMPLIED_END_TAGS[tag])
        elif not self._close({tag}, _SCOPE) and tag == "p":
            self._append(Element("p", {}))

    def _styled(self, tag: str, attributes: dict[str, str]) -> Element:
        is_hidden = "hidden" in attributes or (
            tag == "dialog" and "open" not in attributes
        )
        display = attributes.get("display", "none" if is_hidden else "")
        is_displayed = (
            display != "none" and tag not in _UNRENDERED_TAGS and self._displays(tag)
        )
        visibility = attributes.get("visibility")
        inherits_visible = self.current.is_visible and visibility not in (
            "hidden",
            "collapse",
        )
        return Element(
            tag, attributes, is_displayed, inherits_visible or visibility == "visible"
        )

    def _displays(self, child_tag: str) -> bool:
        parent = self.current
        is_collapsed = parent.tag == "details" and "open" not in parent.attributes
        return parent.is_displayed and (child_tag == "summary" or not is_collapsed)

    def _append(self, node: Element | str) -> None:
        self._open[min(len(self._open) - 1, _MAX_DEPTH)].children.append(node)

    def _innermost(self, tags: set[str] | frozenset[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in self._depths.keys() & tags], default=0
        )

    def _close(
        self, tags: set[str] | frozenset[str], boundary_tags: frozenset[str]
    ) -> bool:
        """Close the innermost open element in ``tags``, along with its open descendants.

        Return False if there is no such element, or if one of ``boundary_tags`` is open inside it.
        """
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(boundary_tags):
            return False
        while len(self._open) > depth:
            self._pop()
        return True

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
        self.current = self._open[-1]
