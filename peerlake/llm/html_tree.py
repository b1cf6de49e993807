"""Parse HTML into a tree of browser-visible content, inferring omitted tags."""

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

from peerlake.llm.html_styles import StyleSheets


def tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories, as defined by the HTML standard and its default style sheet.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
LISTS = tag_set("dir menu ol ul")
CELLS = tag_set("td th")
ROW_GROUPS = tag_set("tbody tfoot thead")
BLOCKS = (HEADINGS | LISTS) | tag_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup hr legend li listing main nav p pre search"
    " section summary table xmp"
)
_VOID_TAGS = tag_set(
    "area base br col embed frame hr img input link meta param source track wbr"
)
_RAW_TEXT_TAGS = tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
_PREFORMATTED_TAGS = tag_set("listing pre textarea xmp")
_NON_RENDERED_TAGS = (_RAW_TEXT_TAGS - _PREFORMATTED_TAGS) | tag_set(
    "audio canvas datalist defs desc metadata rp template video"
)
_FOREIGN_TAGS = tag_set("math svg")
_IGNORED_TAGS = tag_set("body col colgroup head html")
_TABLE_STRUCTURE_TAGS = ROW_GROUPS | tag_set("table tr")
_TABLE_PART_TAGS = CELLS | ROW_GROUPS | tag_set("caption tr")
_TABLE_SCOPE = tag_set("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tag_set("caption object")

# Each rule is (start tags, open elements they implicitly close, scope boundaries).
_IMPLIED_END_TAG_RULES = (
    (tag_set("li"), tag_set("li"), _SCOPE | LISTS),
    (tag_set("dd dt"), tag_set("dd dt"), _SCOPE | tag_set("dl")),
    (BLOCKS, tag_set("p"), _SCOPE | tag_set("button")),
    (HEADINGS, HEADINGS, _SCOPE | BLOCKS),
    (tag_set("a"), tag_set("a"), _SCOPE | BLOCKS),
    (tag_set("optgroup option"), tag_set("option"), tag_set("datalist select")),
    (tag_set("optgroup"), tag_set("optgroup"), tag_set("select")),
    (tag_set("rp rt"), tag_set("rp rt"), tag_set("ruby")),
    (_TABLE_PART_TAGS, CELLS | tag_set("caption"), _TABLE_SCOPE),
    (_TABLE_PART_TAGS - CELLS, tag_set("tr"), _TABLE_SCOPE),
    (ROW_GROUPS | tag_set("caption"), ROW_GROUPS, _TABLE_SCOPE),
    (tag_set("table"), tag_set("table"), _SCOPE),
)

# As in browsers, elements nested deeper than this become siblings. Their text is kept.
MAX_DEPTH = 150

# Matches a comment, declaration or tag. Unterminated markup extends to the end of the input.
_MARKUP = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?) (?P<tag>[A-Za-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+) >?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*+=\s*+(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    """An HTML node. ``displayed=False`` hides its subtree; descendants can override ``visible``."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    block: bool = False
    displayed: bool = True
    visible: bool = True
    preformatted: bool = False
    children: list = field(default_factory=list)


def build_tree(html: str) -> Element:
    """Parse possibly malformed HTML into a tree of visible content. Linked files aren't fetched."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    tokens = list(_tokens(html))
    builder = _TreeBuilder(_collect_style_sheets(tokens))
    for token in tokens:
        if isinstance(token, str):
            builder.text(token)
        elif token["end"]:
            builder.end(token["tag"].lower())
        else:
            builder.start(token["tag"].lower(), token["attributes"])
    return builder.open[0]


def _tokens(html: str) -> Iterator[str | re.Match]:
    """Tokenize HTML, yielding entity-decoded text and a regex match for each tag."""
    pos = 0
    while markup := _MARKUP.search(html, pos):
        yield _decode_entities(html[pos : markup.start()])
        pos = markup.end()
        if not markup["tag"]:
            continue
        yield markup
        start_tag = "" if markup["end"] else markup["tag"].lower()
        if start_tag in _PREFORMATTED_TAGS and html.startswith("\n", pos):
            pos += 1
        if start_tag in _RAW_TEXT_TAGS and not markup["attributes"].endswith("/"):
            end = (
                re.compile(rf"</{start_tag}[\s/>]|\Z", re.IGNORECASE)
                .search(html, pos)
                .start()
            )
            yield (
                _decode_entities(html[pos:end])
                if start_tag == "textarea"
                else html[pos:end]
            )
            pos = end
    yield _decode_entities(html[pos:])


def _decode_entities(text: str) -> str:
    # Truncate decimal references to eight digits, which is already outside the Unicode range,
    # because Python refuses to parse integers with thousands of digits.
    return unescape(_DECIMAL_REFERENCE.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(source: str) -> dict[str, str]:
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(source))
    }


def _collect_style_sheets(tokens: list[str | re.Match]) -> StyleSheets:
    """Collect embedded style sheets, which apply to the whole page unless inside a template."""
    sheets, template_depth = StyleSheets(), 0
    for token, next_token in pairwise(tokens):
        tag = "" if isinstance(token, str) else token["tag"].lower()
        if tag == "template":
            template_depth = (
                max(template_depth - 1, 0) if token["end"] else template_depth + 1
            )
        elif tag == "style" and not token["end"] and not template_depth:
            sheets.add(
                next_token, _parse_attributes(token["attributes"]).get("media", "")
            )
    return sheets


def _create_styled_element(
    tag: str, raw_attributes: str, parent: Element, sheets: StyleSheets
) -> Element:
    """Create an element, resolving how it renders from its tag, attributes, style and parent."""
    attributes = _parse_attributes(raw_attributes)
    style = sheets.style_of(tag, attributes)
    display = style.get("display")
    white_space = style.get("white-space")
    is_hidden = (
        tag in _NON_RENDERED_TAGS
        or display == "none"
        or ("hidden" in attributes and not display)
        or (tag == "dialog" and "open" not in attributes)
        or (_is_collapsed_details(parent) and tag != "summary")
    )
    element = Element(tag, attributes, tag in BLOCKS or tag == "option")
    element.displayed = parent.displayed and not is_hidden
    element.visible = {"visible": True, "hidden": False, "collapse": False}.get(
        style.get("visibility"), parent.visible
    )
    element.preformatted = parent.preformatted or tag in _PREFORMATTED_TAGS
    if display:
        element.block = not display.startswith(("inline", "contents"))
    if white_space:
        element.preformatted = white_space.startswith(("pre", "break-spaces"))
    return element


def _is_collapsed_details(element: Element) -> bool:
    return element.tag == "details" and "open" not in element.attributes


class _TreeBuilder:
    """Builds the tree from a stack of open elements. Hidden content is tracked but not attached."""

    def __init__(self, sheets: StyleSheets):
        self.open = [Element("body")]
        self._sheets = sheets

    def text(self, text: str) -> None:
        parent = self.open[-1]
        if (
            text
            and parent.displayed
            and parent.visible
            and not _is_collapsed_details(parent)
        ):
            parent.children.append(text)

    def start(self, tag: str, raw_attributes: str = "") -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag in _TABLE_PART_TAGS and not self._find({"table"}, _TABLE_SCOPE):
            self.text(" ")
            return
        for start_tags, tags_to_close, boundary_tags in _IMPLIED_END_TAG_RULES:
            if tag in start_tags and (
                depth := self._find(tags_to_close, boundary_tags)
            ):
                del self.open[depth:]
        if tag in _TABLE_PART_TAGS:
            del self.open[self._find(_TABLE_STRUCTURE_TAGS) + 1 :]
            if tag in CELLS and self.open[-1].tag != "tr":
                self.start("tr")

        element = _create_styled_element(
            tag, raw_attributes, self.open[-1], self._sheets
        )
        del self.open[MAX_DEPTH:]
        if element.displayed:
            self.open[-1].children.append(element)
        self.open.append(element)
        if tag in _VOID_TAGS or (
            raw_attributes.endswith("/") and self._find(_FOREIGN_TAGS | _RAW_TEXT_TAGS)
        ):
            self.open.pop()

    def end(self, tag: str) -> None:
        is_table_tag = tag == "table" or tag in _TABLE_PART_TAGS
        boundary_tags = (
            () if tag == "template" else _TABLE_SCOPE if is_table_tag else _SCOPE
        )
        depth = self._find(HEADINGS if tag in HEADINGS else {tag}, boundary_tags)
        if not depth:
            if tag in ("br", "p") and self.open[-1].displayed:
                self.open[-1].children.append(Element(tag, block=tag in BLOCKS))
        elif (
            is_table_tag
            or tag in BLOCKS
            or tag in _NON_RENDERED_TAGS
            or self._find(BLOCKS) < depth
        ):
            del self.open[depth:]
        else:
            # Close a misnested inline element without closing the blocks opened inside it.
            del self.open[depth]

    def _find(self, target_tags, boundary_tags=()) -> int:
        """Return the depth of the innermost matching open element in scope, or 0 if none."""
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in target_tags:
                return depth
            if self.open[depth].tag in boundary_tags:
                break
        return 0
