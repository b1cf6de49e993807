"""Resolve the CSS that controls text visibility and spacing from style sheets and inline styles.

Simple selectors (a tag, class or id, or a tag with one class or id) cascade as in a browser. Rules
that depend on anything else (ancestors, attributes, screen size) are treated as uncertain. To avoid
dropping visible text, an uncertain rule never hides an element but can unhide one hidden by a
lower-priority rule. Finding an element's rules therefore takes two lookups per class or id,
regardless of style sheet size.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

# CSS properties relevant to text extraction, mapped to the values that hide text.
_HIDING_VALUES = {
    "display": {"none"},
    "visibility": {"hidden", "collapse"},
    "white-space": set(),
}
# Whether each media type applies on screen. Any other media query is treated as uncertain.
_MEDIA_APPLIES = {
    "": True,
    "all": True,
    "screen": True,
    "print": False,
    "speech": False,
}

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_STRING = re.compile(r""""[^"\n]*+"|'[^'\n]*+'""")
_ARGUMENT = re.compile(r"\([^()]*+\)|(?<=\[)[^\[\]]*+\]")
_COMBINATOR = re.compile(r"[\s>+~]+")
_SELECTOR_PART = re.compile(r"(::|[.#:]|\[|)([\w-]++|\*|(?<=\[))")
# Matches pseudo-elements, and pseudo-classes that require user interaction.
_STATE_OR_PSEUDO_ELEMENT = re.compile(r"::|:(?:active|after|before|focus|hover|target)")
_INLINE_SPECIFICITY = (float("inf"), 0, 0)


class _Declaration(NamedTuple):
    """A CSS declaration that sorts in cascade order, highest priority last."""

    important: bool
    specificity: tuple
    order: int
    name: str
    value: str
    certain: bool


class StyleSheets:
    """Index of the highest-priority declarations by (tag, class or id), with "" as a wildcard."""

    def __init__(self):
        self._rules: dict[tuple[str, str], dict[tuple, _Declaration]] = defaultdict(
            dict
        )
        self._order = 0

    def add(self, css: str, media: str = "") -> None:
        """Parse a style sheet and add its rules, skipping malformed CSS."""
        *tokens, _ = re.split("([{}])", _STRING.sub("", _COMMENT.sub("", css)))
        block_stack = [("", _media_applies(media))]
        for text, brace in zip(tokens[::2], tokens[1::2], strict=True):
            selectors, applies = block_stack[-1]
            if brace == "{":
                prelude = text.rpartition(";")[2].strip()
                if prelude.startswith("@"):
                    prelude, inner_applies = "", _media_applies(
                        prelude.lower().removeprefix("@media")
                    )
                else:
                    inner_applies = None if selectors else True
                block_stack.append(
                    (
                        prelude,
                        False if inner_applies is False else applies and inner_applies,
                    )
                )
            elif len(block_stack) > 1:
                block_stack.pop()
                if selectors and applies is not False:
                    self._add_rule(selectors, text, certain=bool(applies))

    def style_of(self, tag: str, attributes: dict[str, str]) -> dict[str, str]:
        """Return the cascaded property values for an element, including its inline style."""
        declarations = []
        if self._rules:
            classes = (f".{name}" for name in attributes.get("class", "").split())
            for name in ("", f"#{attributes.get('id', '')}", *classes):
                for key in (("", name), (tag, name)):
                    declarations += self._rules.get(key, {}).values()
        for order, (important, *name_value) in enumerate(
            _parse_declarations(attributes.get("style", ""))
        ):
            declarations.append(
                _Declaration(
                    important, _INLINE_SPECIFICITY, order, *name_value, certain=True
                )
            )
        style = {}
        for *_, name, value, certain in sorted(declarations):
            if certain or style.get(name) in _HIDING_VALUES[name] or value == "visible":
                style[name] = value
        return style

    def _add_rule(self, selectors: str, body: str, certain: bool) -> None:
        declarations = {
            (important, name): value
            for important, name, value in _parse_declarations(body)
        }
        if not declarations:
            return
        self._order += 1
        selectors = _ARGUMENT.sub("", selectors)
        # Commas inside nested parentheses and escaped identifiers are not supported.
        certain &= "(" not in selectors and "\\" not in selectors
        for selector in selectors.split(","):
            if not selector.strip() or _STATE_OR_PSEUDO_ELEMENT.search(selector):
                continue
            key, specificity, is_simple = _parse_selector(selector.strip())
            for (important, name), value in declarations.items():
                always_applies = certain and is_simple
                if always_applies or value not in _HIDING_VALUES[name]:
                    decl = _Declaration(
                        important, specificity, self._order, name, value, always_applies
                    )
                    self._rules[key][name, always_applies] = max(
                        decl, self._rules[key].get((name, always_applies), decl)
                    )


def _media_applies(media: str) -> bool | None:
    return _MEDIA_APPLIES.get(media.strip().lower().removeprefix("only "))


def _parse_declarations(body: str) -> Iterator[tuple[bool, str, str]]:
    """Yield (important, property, value) for each declaration relevant to text extraction."""
    for declaration in "".join(body.lower().split()).split(";"):
        name, _, value = declaration.partition(":")
        if name in _HIDING_VALUES and value:
            yield value.endswith("!important"), name, value.removesuffix("!important")


def _parse_selector(selector: str) -> tuple[tuple[str, str], tuple, bool]:
    """Return the (tag, class or id) key, the specificity, and whether the key ensures a match."""
    parts = _SELECTOR_PART.findall(_COMBINATOR.split(selector)[-1])
    tag = next((ident for prefix, ident in parts if not prefix), "")
    name = next(
        (prefix + ident for prefix, ident in reversed(parts) if prefix in (".", "#")),
        "",
    )
    prefixes = [
        prefix for prefix, ident in _SELECTOR_PART.findall(selector) if ident != "*"
    ]
    id_count, tag_count = prefixes.count("#"), prefixes.count("")
    specificity = id_count, len(prefixes) - id_count - tag_count, tag_count
    return (tag.lower().strip("*"), name), specificity, selector == tag + name
