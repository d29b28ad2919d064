"""Extract the visible text of web pages while preserving their layout.

Paragraphs are separated by a blank line and other blocks by a line break. List items get a marker
and a hanging indent, preformatted text keeps its whitespace, and table cells are aligned in
columns. Pages are independent, so extraction is a single pass with no shuffle.
"""

import re
from collections.abc import Iterator
from typing import NamedTuple
from unicodedata import combining, east_asian_width

import pyarrow as pa
from pyspark.sql import DataFrame

from airtally.llm import html_tree
from airtally.llm.html_tree import Element, parse_visible_tree
from airtally.llm.workers import apply_text_udf

_COLLAPSIBLE_WHITESPACE = re.compile(r"[ \t\n\r\f]+")
_BLOCK_DISPLAYS = ("block", "flex", "grid", "list-item", "table", "table-row")
_LINE_BREAKING_TAGS = html_tree.BLOCKS | html_tree.CELLS | {"option", "tr"}
_COLUMN_GAP = 2
# Wider cells are not truncated: they shift the rest of their row without widening the column.
_MAX_COLUMN_WIDTH = 60
_MAX_PADDING = 240
# Span limits defined by the HTML standard.
_MAX_COLSPAN, _MAX_ROWSPAN = 1_000, 65_534


def extract_text(pages: DataFrame) -> DataFrame:
    """Add a ``text`` column with the visible text of each row's full ``html``.

    The text is empty if the page is null, empty or has no visible content. Malformed, very long
    and deeply nested markup is supported. Duplicate rows get identical text, and an existing
    ``text`` column is overwritten.
    """

    def render_batch(html_batch: pa.Array) -> pa.Array:
        return pa.array(map(render_page, html_batch.to_pylist()), pa.string())

    return pages.withColumn(
        "text", apply_text_udf(pages.sparkSession, render_batch, "string", "html")
    )


def render_page(html: str) -> str:
    """Return the visible text of a single page."""
    return "\n".join(
        _render_lines(parse_visible_tree(html.replace("\r\n", "\n")).children)
    )


class _LineBuffer:
    """Accumulates output lines. Breaks are deferred until the next write so they can collapse."""

    def __init__(self, is_item: bool):
        self.is_item = is_item
        self.next_number: int | None = None
        self._parts: list[str] = []
        self._breaks = self._forced_breaks = 0
        self._space = False

    def ask_breaks(self, count: int) -> None:
        self._breaks = max(self._breaks, count)

    def force_breaks(self, count: int) -> None:
        self._forced_breaks += count
        self.ask_breaks(self._forced_breaks)

    def write(self, text: str) -> None:
        """Append text verbatim, after any pending line breaks or space."""
        if not text:
            return
        if self._parts:
            self._parts.append("\n" * self._breaks or " " * self._space)
        self._parts.append(text)
        self._breaks, self._forced_breaks, self._space = 0, 0, False

    def write_collapsed(self, text: str) -> None:
        if "  " in text or not text.isprintable():
            text = _COLLAPSIBLE_WHITESPACE.sub(" ", text)
        self._space |= text.startswith(" ")
        self.write(text.strip(" "))
        self._space |= text.endswith(" ")

    def write_preformatted(self, text: str) -> None:
        right_trimmed = text.rstrip("\n")
        content = right_trimmed.lstrip("\n")
        self.force_breaks(len(right_trimmed) - len(content))
        self.write(content)
        self.force_breaks(len(text) - len(right_trimmed))

    def lines(self) -> list[str]:
        return "".join(self._parts).split("\n") if self._parts else []


class _Cell(NamedTuple):
    column: int
    span: int
    lines: list[str]


def _render_lines(
    nodes: list[Element | str], keeps_spacing: bool = False, is_item: bool = False
) -> list[str]:
    buffer = _LineBuffer(is_item)
    _render_nodes(nodes, buffer, keeps_spacing)
    return buffer.lines()


def _render_nodes(
    nodes: list[Element | str], buffer: _LineBuffer, keeps_spacing: bool
) -> None:
    for node in nodes:
        if isinstance(node, Element):
            num_breaks = _count_surrounding_breaks(node, buffer)
            buffer.ask_breaks(num_breaks)
            _render_element(node, buffer, _preserves_whitespace(node, keeps_spacing))
            buffer.ask_breaks(num_breaks)
        elif keeps_spacing:
            buffer.write_preformatted(node)
        else:
            buffer.write_collapsed(node)


def _render_element(element: Element, buffer: _LineBuffer, keeps_spacing: bool) -> None:
    if element.tag == "br":
        buffer.force_breaks(1)
    elif element.tag == "table":
        _render_table(element, buffer)
    elif element.tag == "li":
        _render_list_item(element, buffer, keeps_spacing)
    elif element.tag in html_tree.LISTS:
        outer_number = buffer.next_number
        buffer.next_number = (
            _parse_int_attribute(element, "start", 1) if element.tag == "ol" else None
        )
        _render_nodes(element.children, buffer, keeps_spacing)
        buffer.next_number = outer_number
    else:
        _render_nodes(element.children, buffer, keeps_spacing)


def _count_surrounding_breaks(element: Element, buffer: _LineBuffer) -> int:
    display = element.attributes.get("display", "")
    if display.startswith("inline") and element.tag not in ("li", "table"):
        return 0
    if element.tag in html_tree.PARAGRAPHS:
        return 1 if buffer.is_item and element.tag in html_tree.LISTS else 2
    return int(element.tag in _LINE_BREAKING_TAGS or display in _BLOCK_DISPLAYS)


def _preserves_whitespace(element: Element, inherited: bool) -> bool:
    if style := element.attributes.get("white-space"):
        return style.startswith("pre")
    return inherited or element.tag in html_tree.PREFORMATTED


def _parse_int_attribute(element: Element, attribute: str, default: int) -> int:
    int_match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(int_match[1]) if int_match else default


def _render_list_item(item: Element, buffer: _LineBuffer, keeps_spacing: bool) -> None:
    marker = "- "
    if buffer.next_number is not None:
        number = _parse_int_attribute(item, "value", buffer.next_number)
        marker, buffer.next_number = f"{number}. ", number + 1
    if lines := _render_lines(item.children, keeps_spacing, is_item=True):
        indented_lines = [line and " " * len(marker) + line for line in lines[1:]]
        buffer.write("\n".join([marker + lines[0], *indented_lines]))


def _render_table(table: Element, buffer: _LineBuffer) -> None:
    """Render a table, placing the caption and any other non-cell content above the rows."""
    other_nodes: list[Element | str] = []
    rows = [
        [*_parts(row, html_tree.CELLS, other_nodes)]
        for row in _parts(table, {"tr"}, other_nodes)
    ]
    _render_nodes(other_nodes, buffer, keeps_spacing=False)
    buffer.ask_breaks(1)
    grid = _assign_cell_columns(rows)
    offsets = _compute_column_offsets([cell for row in grid for cell in row])
    buffer.write("\n".join(line for row in grid for line in _render_row(row, offsets)))


def _parts(
    parent: Element, tags: set[str], other_nodes: list[Element | str]
) -> Iterator[Element]:
    for child in parent.children:
        tag = child.tag if isinstance(child, Element) else None
        if tag in tags:
            yield child
        elif tag in html_tree.ROW_GROUPS or tag == "form":
            yield from _parts(child, tags, other_nodes)
        else:
            other_nodes.append(child)


def _assign_cell_columns(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell a column index, skipping columns occupied by an earlier row's rowspan."""
    occupied: dict[int, tuple[int, int]] = {}
    grid = []
    for row_index, row in enumerate(rows):
        row_cells, column = [], 0
        for cell in row:
            while occupied.get(column, (0, 0))[0] > row_index:
                column += occupied[column][1]
            colspan = min(
                max(_parse_int_attribute(cell, "colspan", 1), 1), _MAX_COLSPAN
            )
            occupied[column] = (
                row_index + (_parse_int_attribute(cell, "rowspan", 1) or _MAX_ROWSPAN),
                colspan,
            )
            row_cells.append(_Cell(column, colspan, _render_lines(cell.children)))
            column += colspan
        grid.append(row_cells)
    return grid


def _compute_column_offsets(cells: list[_Cell]) -> dict[int, int]:
    """Compute each column's start offset, leaving room for all cells that end before it."""
    cells_by_end: dict[int, list[_Cell]] = {cell.column: [] for cell in cells}
    for cell in cells:
        cells_by_end.setdefault(cell.column + cell.span, []).append(cell)
    offsets, position = {}, 0
    for column in sorted(cells_by_end):
        for cell in filter(lambda cell: cell.lines, cells_by_end[column]):
            width = min(max(map(_display_width, cell.lines)), _MAX_COLUMN_WIDTH)
            position = max(position, offsets[cell.column] + width + _COLUMN_GAP)
        offsets[column] = position
    return offsets


def _render_row(row: list[_Cell], offsets: dict[int, int]) -> list[str]:
    """Render cells side by side, or stack them vertically if several have many lines.

    Such rows indicate a layout table, and stacking avoids interleaving adjacent columns' sentences.
    """
    if sum(len(cell.lines) > 3 for cell in row) > 1:
        return [line for cell in row for line in cell.lines]
    lines = [[] for _ in range(max((len(cell.lines) for cell in row), default=0))]
    line_widths = [0] * len(lines)
    for cell in row:
        for line_index, text in filter(lambda entry: entry[1], enumerate(cell.lines)):
            min_padding = _COLUMN_GAP if lines[line_index] else 0
            padding = min(
                max(offsets[cell.column] - line_widths[line_index], min_padding),
                _MAX_PADDING,
            )
            lines[line_index].append(" " * padding + text)
            line_widths[line_index] += padding + _display_width(text)
    return ["".join(parts) for parts in lines]


def _display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        1 + (east_asian_width(char) in "WF") for char in text if not combining(char)
    )
