"""Resolve the CSS properties that control the visibility and layout of an element's text.

Only ``display``, ``visibility`` and ``white-space`` are parsed. Selectors may match tags, classes,
ids and attributes of the element and its ancestors. A rule that depends on anything else, such as
viewport width, pointer state or siblings, is marked ``DOUBTFUL``: it can reveal text but never
hide it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from enum import IntEnum

# The simple selectors that match an element, in CSS syntax: p, .note, #top, [lang], [lang=de].
SelectorFeatures = frozenset[str]
# A (property, value, is_important) tuple.
Declaration = tuple[str, str, bool]

_HIDING_DECLARATIONS = {
    ("display", "none"),
    ("visibility", "hidden"),
    ("visibility", "collapse"),
}
_GENERATED_CONTENT = ("::", ":before", ":after", ":first-line", ":first-letter")

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"""((?:[^{}"']++|"[^"\n]*+"?|'[^'\n]*+'?)*+)([{}]|\Z)""")
_DECLARATION = re.compile(
    r"(?:^|;)\s*+(display|visibility|white-space)\s*+:\s*+([a-z-]++)[^;!]*+(!\s*+important)?"
)
_ARGUMENTS = re.compile(r"\((?:[^()]++|\([^()]*+\))*+\)")
_SELECTOR = re.compile(r"(?:[^,\[]++|\[[^\]]*+)++")
_SELECTOR_PART = re.compile(
    r"""\s*+(?P<combinator>[>+~])\s*+ | (?P<space>\s++)
      | (?P<name>[.\#](?:[\w-]|\\.)++) | (?P<tag>[\w-]++) | \*
      | \[\s*+(?P<attribute>[\w-]++)\s*+(?:=\s*+["']?(?P<value>[^\]"']*+)["']?\s*+)?\]
      | (?P<condition>::?[\w-]++|\[[^\]]*+\]?) | (?P<invalid>.)""",
    re.VERBOSE,
)


class _Applicability(IntEnum):
    NEVER = 0
    DOUBTFUL = 1
    ALWAYS = 2


def _evaluate_media_query(media: str) -> _Applicability:
    queries = [
        query.strip().removeprefix("only ") for query in media.lower().split(",")
    ]
    if {"", "all", "screen"}.intersection(queries):
        return _Applicability.ALWAYS
    is_non_screen = all(query.startswith(("print", "speech")) for query in queries)
    return _Applicability.NEVER if is_non_screen else _Applicability.DOUBTFUL


def _parse_declarations(text: str) -> list[Declaration]:
    return [
        (name, value, bool(flag))
        for name, value, flag in _DECLARATION.findall(text.lower())
    ]


def get_selector_features(tag: str, attributes: Mapping[str, str]) -> SelectorFeatures:
    """Return the tag, id, class and attribute selectors that match an element."""
    features = {tag, f"#{attributes.get('id', '')}"}
    features.update(f".{name}" for name in attributes.get("class", "").split())
    for name, value in attributes.items():
        features.update((f"[{name}]", f"[{name}={value}]"))
    return frozenset(features)


@dataclass
class _Selector:
    """A parsed CSS selector and its specificity.

    ``steps`` holds the features required of each ancestor and, last, of the element itself.
    ``parents`` holds the indices of the steps that must match a direct parent (``>``).
    """

    applies: _Applicability
    steps: list[set[str]] = field(default_factory=lambda: [set()])
    parents: set[int] = field(default_factory=set)
    ids: int = 0
    classes: int = 0
    tags: int = 0

    @classmethod
    def parse(cls, text: str, applicability: _Applicability) -> _Selector:
        selector = cls(applicability if text else _Applicability.NEVER)
        for part in _SELECTOR_PART.finditer(text):
            selector._extend(part)
        return selector

    def _extend(self, part: re.Match) -> None:
        step = self.steps[-1]
        if part["space"] or part["combinator"] == ">":
            if part["combinator"]:
                self.parents.add(len(self.steps) - 1)
            self.steps.append(set())
        elif part["tag"]:
            step.add(part["tag"].lower())
        elif part["name"]:
            step.add(part["name"].replace("\\", ""))
        elif part["attribute"]:
            value = "" if part["value"] is None else f"={part['value']}"
            step.add(f"[{part['attribute'].lower()}{value}]")
        elif part["invalid"] or part[0].lower().startswith(_GENERATED_CONTENT):
            self.applies = _Applicability.NEVER
        elif part["combinator"] or part["condition"]:
            self.applies = min(self.applies, _Applicability.DOUBTFUL)
            if part["combinator"]:
                step.clear()
        self.ids += part[0].startswith("#")
        self.classes += part[0].startswith((".", "[", ":"))
        self.tags += bool(part["tag"])

    def matches(self, path: Sequence[SelectorFeatures]) -> bool:
        """Return whether the selector matches the last element of a root-to-element path."""
        depths = [len(path) - 1] if self.steps[-1] <= path[-1] else []
        for index in reversed(range(len(self.steps) - 1)):
            if not depths:
                break
            candidates = (
                [d - 1 for d in depths if d]
                if index in self.parents
                else range(depths[-1])
            )
            depths = [d for d in candidates if self.steps[index] <= path[d]]
        return bool(depths)


def _iter_css_rules(css: str, media: str) -> Iterator[tuple[str, str, _Applicability]]:
    """Yield each rule's selectors, body and the applicability of its enclosing blocks."""
    block_stack = [("@", _evaluate_media_query(media))]
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", css)):
        outer_prelude, applicability = block_stack[-1]
        if brace == "{":
            prelude = text.rpartition(";")[2].strip()
            if prelude.lower().startswith("@media"):
                applicability = min(
                    applicability, _evaluate_media_query(prelude[len("@media") :])
                )
            elif prelude.startswith("@") or not outer_prelude.startswith("@"):
                applicability = min(applicability, _Applicability.DOUBTFUL)
            block_stack.append((prelude, applicability))
        elif len(block_stack) > 1:
            block_stack.pop()
            if not outer_prelude.startswith("@"):
                yield outer_prelude, text, applicability


class StyleSheet:
    """A page's CSS rules, each indexed by one feature to limit the rules tested per element."""

    def __init__(self) -> None:
        self._rules: list[tuple[_Selector, list[Declaration]]] = []
        self._by_trait: dict[str, list[int]] = defaultdict(list)

    def __bool__(self) -> bool:
        return bool(self._rules)

    def add(self, css: str, media: str = "") -> None:
        """Add the rules of a ``style`` element, skipping any that cannot be parsed."""
        for selectors, body, applicability in _iter_css_rules(css, media):
            declarations = _parse_declarations(body)
            non_hiding = [
                decl for decl in declarations if decl[:2] not in _HIDING_DECLARATIONS
            ]
            for text in (
                _SELECTOR.findall(_ARGUMENTS.sub("", selectors)) if declarations else ()
            ):
                selector = _Selector.parse(text.strip(), applicability)
                if applicable := ([], non_hiding, declarations)[selector.applies]:
                    # Ids and classes are more selective, and sort before attributes and tags.
                    self._by_trait[min(selector.steps[-1], default="*")].append(
                        len(self._rules)
                    )
                    self._rules.append((selector, applicable))

    def style(
        self, path: Sequence[SelectorFeatures], inline_style: str
    ) -> dict[str, str]:
        """Return the cascaded properties of the last element of a root-to-element path.

        Precedence is ``!important``, then ``inline_style``, then specificity, then source order.
        """
        matched = []
        for feature in (*path[-1], "*") if path else ():
            for index in self._by_trait.get(feature, ()):
                selector, declarations = self._rules[index]
                if selector.matches(path):
                    matched.append(
                        (
                            selector.ids,
                            selector.classes,
                            selector.tags,
                            index,
                            declarations,
                        )
                    )
        cascade = [
            decl for *_, declarations in sorted(matched) for decl in declarations
        ]
        cascade += _parse_declarations(inline_style)
        return {
            name: value for name, value, _ in sorted(cascade, key=lambda decl: decl[2])
        }
