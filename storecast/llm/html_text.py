"""Convert HTML to plain text, preserving block spacing, lists and table alignment."""

from __future__ import annotations

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import accumulate, chain

import pyarrow as pa
from pyspark.sql import DataFrame

from storecast.llm import html_tree
from storecast.llm.arrays import make_text_udf
from storecast.llm.frames import with_struct_fields
from storecast.llm.html_tree import Element

CELL_GAP = 2
# The HTML standard clamps colspan to this value.
_MAX_CELL_SPAN = 1000

_SPACES = re.compile(r"[\t\n\f][ \t\n\f]*| [ \t\n\f]+")
_NUMBER = re.compile(r"\s*(-?[0-9]{1,9})")
_BLOCK_DISPLAYS = (
    "block",
    "flex",
    "grid",
    "list-item",
    "table",
    "table-row",
    "flow-root",
)
_LINE_BREAKING_TAGS = html_tree.BLOCKS | html_tree.CELLS | {"tr", "caption", "option"}

# A layout task: a generator that yields subtasks, each of which completes before it resumes.
type _Work = Iterator[_Work]


def _run_trampoline(task: _Work) -> None:
    """Run nested tasks on an explicit stack so deep pages cannot hit the recursion limit."""
    stack = [task]
    while stack:
        if subtask := next(stack[-1], None):
            stack.append(subtask)
        else:
            stack.pop()


def _get_int_attribute(element: Element, name: str, default: int) -> int:
    match = _NUMBER.match(element.attributes.get(name) or "")
    return int(match[1]) if match else default


def _display_width(text: str) -> int:
    """Return the width in terminal columns: 2 per wide character, 0 per combining character."""
    if text.isascii():
        return len(text)
    base_chars = (char for char in text if not unicodedata.combining(char))
    return sum(
        2 if unicodedata.east_asian_width(char) in "WF" else 1 for char in base_chars
    )


class _FlowLayout:
    """Lay out nodes top to bottom, deferring breaks until the next text so margins collapse."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks = 1
        self._space = False
        self._margins: list[str] = []
        self._next_numbers: list[int | None] = []

    def lines(self) -> list[str]:
        lines = ["".join(parts).rstrip() for parts in self._lines]
        non_empty = [index for index, line in enumerate(lines) if line]
        return lines[non_empty[0] : non_empty[-1] + 1] if non_empty else []

    def _write(self, text: str) -> None:
        if self._breaks:
            self._lines += [[] for _ in range(self._breaks - 1)] + [self._margins]
            self._margins = [" " * len(margin) for margin in self._margins]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False

    def _write_lines(self, lines: list[str]) -> None:
        for index, line in enumerate(lines):
            self._breaks += index > 0
            if line:
                self._write(line)

    def _write_collapsed(self, text: str) -> None:
        text = _SPACES.sub(" ", text)
        self._space |= text.startswith(" ")
        if stripped := text.strip(" "):
            self._write(stripped)
            self._space = text.endswith(" ")

    def add(self, parent: Element, nodes: Iterable[Element | str]) -> _Work:
        for node in nodes:
            if not isinstance(node, str):
                yield self._element(node)
            elif parent.keeps_spaces:
                self._write_lines(node.split("\n"))
            else:
                self._write_collapsed(node)

    def _spacing(self, element: Element) -> int:
        """Return the line breaks around an element: 0 inline, 1 new line, 2 blank line."""
        tag, display = element.tag, element.display
        if display and display.startswith("inline"):
            return 0
        if tag in html_tree.SPACED_BLOCKS and not (
            tag in html_tree.LISTS and self._next_numbers
        ):
            return 2
        return int(tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)

    def _marker(self, item: Element) -> str:
        if not self._next_numbers or self._next_numbers[-1] is None:
            return "- "
        number = _get_int_attribute(item, "value", self._next_numbers[-1])
        self._next_numbers[-1] = number + 1
        return f"{number}. "

    def _element(self, element: Element) -> _Work:
        tag, spacing = element.tag, self._spacing(element)
        self._breaks = max(self._breaks, spacing)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            yield self._table(element)
        elif tag in html_tree.LISTS:
            self._next_numbers.append(
                _get_int_attribute(element, "start", 1) if tag == "ol" else None
            )
            yield self.add(element, element.children)
            self._next_numbers.pop()
        elif spacing and tag in ("li", "dd", "blockquote"):
            self._margins.append(self._marker(element) if tag == "li" else "  ")
            yield self.add(element, element.children)
            self._margins.pop()
        else:
            yield self.add(element, element.children)
        self._breaks = max(self._breaks, spacing)

    def _table(self, table: Element) -> _Work:
        non_cell_nodes: list[Element | str] = []
        rows = list(_iter_table_rows(table, non_cell_nodes))
        if all(
            len(cells) == 1 and "rowspan" not in cells[0].attributes for cells in rows
        ):
            # A single-column table needs no alignment, so render it as ordinary blocks.
            yield self.add(table, table.children)
            return
        caption = _FlowLayout()
        cell_layouts = [[(cell, _FlowLayout()) for cell in cells] for cells in rows]
        yield caption.add(table, non_cell_nodes)
        for cell, layout in chain.from_iterable(cell_layouts):
            yield layout.add(cell, cell.children)
        self._write_lines(caption.lines() + _render_table_lines(cell_layouts))


def _iter_table_rows(
    group: Element, non_cell_nodes: list[Element | str]
) -> Iterator[list[Element]]:
    """Yield each row's cells, appending captions and other content to ``non_cell_nodes``."""
    cells = []
    for node in group.children:
        tag = None if isinstance(node, str) else node.tag
        if tag in html_tree.CELLS:
            cells.append(node)
        elif tag == "tr" or tag in html_tree.ROW_GROUPS:
            yield from _iter_table_rows(node, non_cell_nodes)
        else:
            non_cell_nodes.append(node)
    if cells:
        yield cells


def _render_table_lines(rows: list[list[tuple[Element, _FlowLayout]]]) -> list[str]:
    """Render laid-out cells as aligned text lines, sizing each column to its widest line."""
    widths: dict[int, int] = defaultdict(int)
    next_free_row: dict[int, int] = defaultdict(int)
    grid = []
    for row, cells in enumerate(rows):
        column, placed_cells = 0, []
        for cell, layout in cells:
            while next_free_row[column] > row:
                column += 1
            lines = layout.lines()
            placed_cells.append((column, lines))
            colspan = min(
                max(_get_int_attribute(cell, "colspan", 1), 1), _MAX_CELL_SPAN
            )
            width = max(map(_display_width, lines), default=0) + CELL_GAP
            for spanned_column in range(column, column + colspan):
                widths[spanned_column] = max(
                    widths[spanned_column], -(-width // colspan)
                )
                next_free_row[spanned_column] = row + _get_int_attribute(
                    cell, "rowspan", 1
                )
            column += colspan
        grid.append(placed_cells)

    offsets = list(
        accumulate((widths[column] for column in range(len(widths))), initial=0)
    )
    result = []
    for placed_cells in grid:
        height = max(len(lines) for _, lines in placed_cells)
        parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for column, lines in placed_cells:
            for index, line in enumerate(lines):
                parts[index] += [" " * (offsets[column] - line_widths[index]), line]
                line_widths[index] = offsets[column] + _display_width(line)
        result += map("".join, parts)
    return result


def render_page(html: str | None) -> dict[str, str | None]:
    """Return the ``title`` and visible ``text`` of an HTML page."""
    if html is None:
        return {"title": None, "text": None}
    title, root = html_tree.parse_page(html)
    layout = _FlowLayout()
    _run_trampoline(layout.add(root, root.children))
    return {"title": title, "text": "\n".join(layout.lines())}


def extract_text(pages: DataFrame, html_column: str = "html") -> DataFrame:
    """Add each page's ``title`` and all visible ``text``, including navigation and footers.

    Paragraphs, headings, lists and tables are separated by blank lines; other blocks start a new
    line. List items get a dash or number and a hanging indent; table cells are aligned in columns.

    Null HTML yields nulls, and HTML with no visible content yields an empty string. Malformed HTML
    is repaired much as a browser would. Rows are rendered independently, with no limit on length,
    width or nesting depth, so duplicate rows are preserved and no shuffle is needed. Existing
    ``title`` and ``text`` columns are replaced; all other columns are preserved.
    """
    page_type = pa.struct({"title": pa.string(), "text": pa.string()})
    render_udf = make_text_udf(
        lambda batch: pa.array(map(render_page, batch.to_pylist()), page_type),
        "title string, text string",
    )
    return with_struct_fields(pages, render_udf(html_column))
