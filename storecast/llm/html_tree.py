"""Parse HTML into a tree of its visible content, tolerating omitted tags.

Visibility is determined by tag names, attributes, and inline and embedded styles. External style
sheets are not fetched, and scripts are not run.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape

from storecast.llm.html_styles import (
    StyleSheet,
    SelectorFeatures,
    get_selector_features,
)


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
LISTS = _tag_set("ul ol menu dir")
CELLS = _tag_set("td th")
ROW_GROUPS = _tag_set("thead tbody tfoot")
PREFORMATTED = _tag_set("pre listing plaintext xmp textarea")
SPACED_BLOCKS = (
    HEADINGS | LISTS | PREFORMATTED | _tag_set("p blockquote dl figure hr table")
)
BLOCKS = SPACED_BLOCKS | _tag_set(
    "address article aside center dd details dialog div dt fieldset figcaption footer form header "
    "hgroup legend li main nav search section summary"
)

_VOID_TAGS = _tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_NON_RENDERED_TAGS = _tag_set(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script "
    "style template title video"
)
_TABLE_PARTS = CELLS | ROW_GROUPS | _tag_set("tr caption colgroup")
_TABLE_SCOPE = _tag_set("table template")
_DEFAULT_SCOPE = _TABLE_SCOPE | CELLS | _tag_set("caption button object")
_FOREIGN_TAGS = _tag_set("svg math")
_ROOT_TAGS = _tag_set("html body")

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_END_TAGS = {
    "a": (_tag_set("a"), _DEFAULT_SCOPE | BLOCKS),
    "li": (_tag_set("li"), _DEFAULT_SCOPE | LISTS),
    "tr": (_TABLE_PARTS - ROW_GROUPS, _TABLE_SCOPE),
    "option": (_tag_set("option"), _DEFAULT_SCOPE),
    "optgroup": (_tag_set("option optgroup"), _DEFAULT_SCOPE),
    **dict.fromkeys(("dt", "dd"), (_tag_set("dt dd"), _DEFAULT_SCOPE | {"dl"})),
    **dict.fromkeys(("rt", "rp"), (_tag_set("rt rp"), _DEFAULT_SCOPE | {"ruby"})),
    **dict.fromkeys(HEADINGS, (HEADINGS, _DEFAULT_SCOPE | BLOCKS - HEADINGS)),
    **dict.fromkeys(CELLS, (_TABLE_PARTS - ROW_GROUPS - {"tr"}, _TABLE_SCOPE)),
    **dict.fromkeys(ROW_GROUPS | {"caption", "colgroup"}, (_TABLE_PARTS, _TABLE_SCOPE)),
}

# Raw text elements: everything up to the end tag is text, even if it looks like markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE | re.ASCII)
    for tag in _tag_set(
        "iframe noembed noframes noscript plaintext script style textarea title xmp"
    )
}
# Matches a tag, comment or declaration. An unterminated one extends to the end of input, as in a
# browser. This keeps the scan linear on input where the stdlib parser is quadratic or raises.
_MARKUP = re.compile(
    r"""<(?P<slash>/?) (?P<tag>[a-zA-Z][^\s/>]*+)
         (?P<attributes>(?: [^>=]++ | =\s*+(?:"[^"]*+"?|'[^']*+'?)? )*+) >?
      | <!-- (?: -?> | .*?(?:--!?>|\Z) )
      | <[!?/] [^>]*+ >?""",
    re.VERBOSE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)|'([^']*+)|(\S*+))["']?)?"""
)
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{99,}")


@dataclass
class Element:
    """An HTML element with its visible child elements and text nodes."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    traits: SelectorFeatures = frozenset()
    display: str | None = None
    removed: bool = False
    invisible: bool = False
    keeps_spaces: bool = False
    ended: bool = False

    @property
    def folded(self) -> bool:
        """Whether this is a collapsed ``details`` element, which shows only its ``summary``."""
        return self.tag == "details" and "open" not in self.attributes

    def child(
        self, tag: str, attributes: dict[str, str], style: dict[str, str]
    ) -> Element:
        """Create a child that inherits this element's visibility and white-space handling."""
        child = Element(tag, attributes, display=style.get("display"))
        child.removed = (
            self.removed
            or tag in _NON_RENDERED_TAGS
            or child.display == "none"
            or ("hidden" in attributes and child.display is None)
            or (tag == "dialog" and "open" not in attributes)
            or (self.folded and tag != "summary")
        )
        visibility = style.get("visibility")
        white_space = style.get("white-space")
        child.invisible = visibility in ("hidden", "collapse") or (
            self.invisible and visibility != "visible"
        )
        child.keeps_spaces = (
            white_space.startswith("pre")
            if white_space
            else self.keeps_spaces or tag in PREFORMATTED
        )
        return child


class _TreeBuilder:
    def __init__(self, sheet: StyleSheet) -> None:
        self._sheet = sheet
        # The root matches html and body selectors, since those tags may be omitted.
        self.root = Element("", traits=_ROOT_TAGS)
        self.title: str | None = None
        self._open = [self.root]
        self._open_traits = [self.root.traits]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def _innermost(self, tags: frozenset[str] | set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags.intersection(self._depths)),
            default=0,
        )

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth or self._open[-1].ended:
            tag = self._open.pop().tag
            self._open_traits.pop()
            self._depths[tag].pop()
            if not self._depths[tag]:
                del self._depths[tag]

    def _end(self, tags: frozenset[str] | set[str], scope: frozenset[str]) -> bool:
        depth = self._innermost(tags)
        if not depth or depth < self._innermost(scope):
            return False
        self._pop_to(depth)
        return True

    def _styled(self, tag: str, attributes: dict[str, str]) -> Element:
        inline_style = attributes.get("style", "")
        if not (inline_style or self._sheet):
            return self._open[-1].child(tag, attributes, {})
        self._open_traits.append(get_selector_features(tag, attributes))
        style = self._sheet.style(self._open_traits, inline_style)
        if tag in _ROOT_TAGS:
            # Ignore hiding styles on html and body: such pages rely on a script to reveal them.
            style = {
                name: value for name, value in style.items() if name == "white-space"
            }
        element = self._open[-1].child(tag, attributes, style)
        element.traits = self._open_traits.pop()
        return element

    def _push(self, tag: str, attributes: dict[str, str]) -> None:
        element = self._styled(tag, attributes)
        if not element.removed:
            self._open[-1].children.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            self._open_traits.append(element.traits)

    def start_tag(self, tag: str, attributes: dict[str, str]) -> None:
        if tag == "head" or (tag in _TABLE_PARTS and "table" not in self._depths):
            return
        while tag in _IMPLIED_END_TAGS and self._end(*_IMPLIED_END_TAGS[tag]):
            pass
        if tag in BLOCKS:
            self._end({"p"}, _DEFAULT_SCOPE)
        if tag in _TABLE_PARTS:
            self._pop_to(self._innermost(_TABLE_PARTS | _TABLE_SCOPE) + 1)
        if tag in CELLS and self._innermost({"tr"}) < self._innermost({"table"}):
            self._push("tr", {})
        self._push(tag, attributes)

    def end_tag(self, tag: str) -> None:
        if tag in _ROOT_TAGS:
            return
        if tag == self._open[-1].tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self._push(tag, {})
        elif tag == "table" or tag in _TABLE_PARTS:
            self._end({tag}, _TABLE_SCOPE)
        elif tag in _NON_RENDERED_TAGS:
            self._end({tag}, frozenset())
        elif tag in BLOCKS or tag in _DEFAULT_SCOPE:
            scope = _DEFAULT_SCOPE | LISTS if tag == "li" else _DEFAULT_SCOPE
            if (
                not self._end(HEADINGS if tag in HEADINGS else {tag}, scope)
                and tag == "p"
            ):
                self._push(tag, {})
                self._end({tag}, scope)
        elif not self._end({tag}, _DEFAULT_SCOPE | BLOCKS) and tag in self._depths:
            # A misnested inline end tag must not split the block, so defer it until the block ends.
            self._open[self._innermost({tag})].ended = True

    def text(self, data: str) -> None:
        parent = self._open[-1]
        if (
            parent.tag == "title"
            and self.title is None
            and not self._innermost(_FOREIGN_TAGS)
        ):
            self.title = " ".join(data.split())
        if not data or parent.removed or parent.invisible or parent.folded:
            return
        if parent.tag in PREFORMATTED and not parent.children:
            data = data.removeprefix("\n")
        parent.children.append(data)


def _decode_entities(text: str) -> str:
    return unescape(_OVERLONG_REFERENCE.sub("&#0", text)) if "&" in text else text


class _NamespaceTracker:
    """Track SVG and MathML content, the only contexts in which ``/>`` closes an element."""

    def __init__(self) -> None:
        self._entered = [""]

    @property
    def is_foreign(self) -> bool:
        return self._entered[-1] in _FOREIGN_TAGS

    def ends_at_once(self, tag: str, raw_attrs: str | None) -> bool:
        """Update the namespace stack for a tag and return whether the tag is self-closing."""
        if raw_attrs is None:
            if tag and tag == self._entered[-1]:
                self._entered.pop()
            return False
        while self.is_foreign and tag in BLOCKS:
            self._entered.pop()
        if (self.is_foreign or tag in _FOREIGN_TAGS) and _ATTRIBUTE.sub(
            " ", raw_attrs
        ).endswith("/"):
            return tag not in _VOID_TAGS
        if tag in _FOREIGN_TAGS or (self.is_foreign and tag == "foreignobject"):
            self._entered.append(tag)
        return False


def _tokens(html: str) -> Iterator[tuple[str, str, str | None]]:
    """Yield (text, following tag or "", raw attributes). Attributes are None unless a start tag."""
    pos = 0
    raw_text = ""
    namespace = _NamespaceTracker()
    while markup := _MARKUP.search(html, pos):
        text = raw_text or _decode_entities(html[pos : markup.start()])
        raw_text = ""
        pos = markup.end()
        tag = (markup["tag"] or "").lower()
        raw_attrs = None if markup["slash"] else markup["attributes"]
        yield text, tag, raw_attrs
        if namespace.ends_at_once(tag, raw_attrs):
            yield "", tag, None
        elif tag in _RAW_TEXT_END_PATTERNS and raw_attrs is not None:
            start = pos
            pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
            raw_text = (
                _decode_entities(html[start:pos])
                if tag in ("title", "textarea")
                else html[start:pos]
            )
    yield raw_text or _decode_entities(html[pos:]), "", None


def _parse_attributes(raw_attrs: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(raw_attrs))
    }


def _build_style_sheet(tokens: list[tuple[str, str, str | None]]) -> StyleSheet:
    """Collect rules from ``style`` elements outside templates. They apply to earlier markup too."""
    sheet, template_depth = StyleSheet(), 0
    for index, (_, tag, raw_attrs) in enumerate(tokens):
        if tag == "template":
            template_depth = (
                max(template_depth - 1, 0) if raw_attrs is None else template_depth + 1
            )
        elif tag == "style" and raw_attrs is not None and not template_depth:
            sheet.add(
                tokens[index + 1][0], _parse_attributes(raw_attrs).get("media", "")
            )
    return sheet


def parse_page(html: str) -> tuple[str | None, Element]:
    """Return the page's title (None if missing) and the tree of its visible content."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\0", "")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
    )
    tokens = list(_tokens(html))
    builder = _TreeBuilder(_build_style_sheet(tokens))
    for text, tag, raw_attrs in tokens:
        builder.text(text)
        if raw_attrs is not None:
            builder.start_tag(tag, _parse_attributes(raw_attrs))
        elif tag:
            builder.end_tag(tag)
    return builder.title, builder.root
