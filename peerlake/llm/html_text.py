"""Render HTML pages as plain text, preserving their layout.

All visible text is kept, including navigation and footers. Blocks start on a new line, paragraphs
are separated by a blank line, list items get markers and hanging indents, and table cells are
aligned.

Pages are processed independently, so there is no shuffle and duplicate rows get identical results.
A null or empty page produces an empty string. Time and memory are linear in the page size.
"""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import Column

from peerlake.llm.batches import apply_row_udf
from peerlake.llm.documents import sanitise_text
from peerlake.llm.html_tree import (
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    build_tree,
    tag_set,
)

_MARGIN_TAGS = HEADINGS | LISTS | tag_set("blockquote dl figure hr p pre table")
_INDENTED_TAGS = tag_set("blockquote dd")
_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

COLUMN_GAP = 2
# Cells beyond these width and column limits are rendered in full but do not widen other rows.
MAX_ALIGNED_WIDTH = 60
MAX_ALIGNED_COLUMNS = 50


def extract_visible_text(html: Column | str = "html") -> Column:
    """Extract the visible text from an HTML column."""
    return apply_row_udf(render, "string", sanitise_text(html))


def render(html: str) -> str:
    return "\n".join(_render_lines(build_tree(html)))


class _LineBuffer:
    """Output line buffer that collapses the margins of adjacent blocks into one blank line."""

    def __init__(self, in_item: bool):
        self.in_item = in_item
        self.lines: list[str] = []
        self._line: list[str] = []
        self._space = self._gap = False

    def write(self, text: str, preformatted: bool) -> None:
        if preformatted:
            for line_idx, line in enumerate(text.split("\n")):
                if line_idx:
                    self.break_line()
                self._add(line)
        else:
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
            self._space |= text.startswith(" ")
            self._add(text.strip(" "))
            self._space |= text.endswith(" ")

    def break_line(self) -> None:
        if self._line or self.lines:
            self.extend(["".join(self._line)])
        self._line = []

    def end_block(self, has_margin: bool = False) -> None:
        if self._line:
            self.break_line()
        self._gap |= has_margin

    def extend(self, lines: list[str], marker: str = "") -> None:
        """Append lines, prefixing the first with ``marker`` and indenting the rest to match."""
        for line in lines:
            if self._gap and self.lines and self.lines[-1] and line:
                self.lines.append("")
            self.lines.append(marker + line if line else "")
            self._gap, marker = False, " " * len(marker)

    def _add(self, text: str) -> None:
        if text:
            self._line.append(f" {text}" if self._space and self._line else text)
            self._space = False


def _render_lines(element: Element, in_item: bool = False) -> list[str]:
    """Render an element's content as a standalone list of lines."""
    buffer = _LineBuffer(in_item)
    _render_children(element, buffer)
    buffer.end_block()
    while buffer.lines and not buffer.lines[-1]:
        buffer.lines.pop()
    return buffer.lines


def _render_children(parent: Element, buffer: _LineBuffer) -> None:
    markers = _iter_list_markers(parent)
    for child in parent.children:
        if isinstance(child, str):
            buffer.write(child, parent.preformatted)
        elif child.tag == "br":
            buffer.break_line()
        elif child.block or child.tag == "table":
            has_margin = child.tag in _MARGIN_TAGS and not (
                buffer.in_item and child.tag in LISTS
            )
            buffer.end_block(has_margin)
            if child.tag == "li":
                buffer.extend(_render_lines(child, in_item=True), next(markers))
            elif child.tag == "table":
                buffer.extend(_render_table(child))
            elif child.tag in _INDENTED_TAGS:
                buffer.extend(_render_lines(child), "  ")
            else:
                _render_children(child, buffer)
            buffer.end_block(has_margin)
        elif child.tag == "li":
            # Separate inline list items (e.g. in a menu) so their words do not run together.
            buffer.write(" ", preformatted=False)
            _render_children(child, buffer)
        else:
            _render_children(child, buffer)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _iter_list_markers(parent: Element) -> Iterator[str]:
    """Yield the bullet or number marker for each block-level ``li`` child."""
    elements = (child for child in parent.children if isinstance(child, Element))
    items = [child for child in elements if child.tag == "li" and child.block]
    step = -1 if "reversed" in parent.attributes else 1
    number = _get_int_attribute(parent, "start", 1 if step > 0 else len(items)) - step
    for item in items:
        number = _get_int_attribute(item, "value", number + step)
        yield f"{number}. " if parent.tag == "ol" else "- "


class _Cell(NamedTuple):
    column: int
    next_column: int
    lines: list[str]


def _render_table(table: Element) -> list[str]:
    """Render the caption and any other non-cell content, followed by the aligned rows."""
    non_cell_content = Element("div")
    rows = list(
        _build_cell_grid(
            _iter_table_parts(table, {"tr"}, non_cell_content), non_cell_content
        )
    )
    offsets = _column_starts([cell for row in rows for cell in row])
    return _render_lines(non_cell_content) + [
        line for row in rows for line in _render_row(row, offsets)
    ]


def _iter_table_parts(
    parent: Element, target_tags, non_cell_content: Element
) -> Iterator[Element]:
    """Yield children matching ``target_tags``, recursing into row groups.

    All other children are appended to ``non_cell_content``.
    """
    for child in parent.children:
        if isinstance(child, Element) and child.tag in target_tags:
            yield child
        elif isinstance(child, Element) and child.tag in ROW_GROUPS:
            yield from _iter_table_parts(child, target_tags, non_cell_content)
        else:
            non_cell_content.children.append(child)


def _build_cell_grid(
    rows: Iterator[Element], non_cell_content: Element
) -> Iterator[list[_Cell]]:
    """Assign each cell a column range, skipping columns occupied by an earlier rowspan."""
    next_free_row = [0] * MAX_ALIGNED_COLUMNS
    for row_idx, row in enumerate(rows):
        cells, column = [], 0
        for cell in _iter_table_parts(row, CELLS, non_cell_content):
            while column < MAX_ALIGNED_COLUMNS and next_free_row[column] > row_idx:
                column += 1
            end = column + min(
                max(_get_int_attribute(cell, "colspan", 1), 1), MAX_ALIGNED_COLUMNS
            )
            for spanned_column in range(column, min(end, MAX_ALIGNED_COLUMNS)):
                next_free_row[spanned_column] = row_idx + _get_int_attribute(
                    cell, "rowspan", 1
                )
            cells.append(_Cell(column, end, _render_lines(cell)))
            column = end
        yield cells


def _column_starts(cells: list[_Cell]) -> list[int]:
    offsets = [0]
    for cell in sorted(cells, key=lambda cell: cell.next_column):
        if cell.next_column <= MAX_ALIGNED_COLUMNS:
            offsets += offsets[-1:] * (cell.next_column + 1 - len(offsets))
            if cell.lines:
                width = min(max(map(_display_width, cell.lines)), MAX_ALIGNED_WIDTH)
                offsets[-1] = max(
                    offsets[-1], offsets[cell.column] + width + COLUMN_GAP
                )
    return offsets


def _render_row(cells: list[_Cell], offsets: list[int]) -> list[str]:
    height = max((len(cell.lines) for cell in cells), default=0)
    fragments = [[] for _ in range(height)]
    widths = [0] * height
    for cell in cells:
        start = offsets[min(cell.column, len(offsets) - 1)]
        for line_idx, line in enumerate(cell.lines):
            if line:
                padding = max(
                    start - widths[line_idx], COLUMN_GAP if widths[line_idx] else 0
                )
                fragments[line_idx].append(" " * padding + line)
                widths[line_idx] += padding + _display_width(line)
    return ["".join(line) for line in fragments]


def _display_width(line: str) -> int:
    """Return the monospace width, counting combining marks as 0 and wide East Asian glyphs as 2."""
    if line.isascii():
        return len(line)
    base_chars = (char for char in line if not unicodedata.combining(char))
    return sum(
        1 + (unicodedata.east_asian_width(char) in ("W", "F")) for char in base_chars
    )
