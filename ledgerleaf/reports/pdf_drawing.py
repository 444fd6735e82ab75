"""Spark expressions that render statement lines as PDF drawing commands.

Each line moves the origin down one row before it is drawn, so a page is the concatenation of its
lines in order. Values use a monospaced font, so their width follows from their length. Text is
never truncated: long values wrap, and anything that does not fit at a legible size continues in an
overflow note. Unsupported characters are rendered as code points, such as ``[U+1F381]``.

PDF operators used: ``cm`` moves the origin; ``re`` defines a rectangle, which ``S`` strokes and
``f`` fills; ``g``, ``G`` and ``rg`` set colours; ``BT`` and ``ET`` delimit text, where ``Tf`` sets
the font, ``Tm`` and ``Td`` set the position, ``Tz`` scales horizontally, and ``Tj`` and ``'`` draw.
"""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    ceil,
    col,
    concat_ws,
    encode,
    floor,
    format_string,
    length,
    lit,
    lpad,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    when,
)

from ledgerleaf.functions.documents import FIRST_PAGE_LINES, PAGE_LINES
from ledgerleaf.operators.customers import HEADER_LABELS
from ledgerleaf.operators.statements import LINE_COLUMNS, LINE_HEADERS
from ledgerleaf.reports.pdf_file import (
    NOTE_FONT_SIZE,
    NOTE_MARKER,
    PAGE_HEIGHT,
    PAGE_WIDTH,
)
from ledgerleaf.session import built_once

CUSTOMER_TITLE = "INFORMASI NASABAH"
LINES_TITLE = "MUTASI TRANSAKSI"

# Lengths are in points.
_COLUMN_WIDTHS = (34, 72, 76, 60, 168, 66, 88)
_TABLE_WIDTH = sum(_COLUMN_WIDTHS)
_TOP_MARGIN = 56
_ROW_HEIGHT = 18
_PADDING = 3
_LINE_FONT, _HEADER_FONT, _TITLE_FONT = 7, 9, 14
_GLYPH_WIDTH = 0.6

_NEXT_ROW = f"1 0 0 1 0 -{_ROW_HEIGHT} cm"
_FREE_TEXT_COLUMNS = ("description", "txn_type")
_SUPPORTED_CHAR_PATTERN = r"[ -~\xA0-\xFF]"
_CONTINUATION_MARKER = "[...]"


def _concat(*parts: Column | str) -> Column:
    return concat_ws("", *map(lit, parts))


@dataclass(frozen=True)
class _TextBox:
    """A text box defined by its left edge, vertical centre, dimensions and font size."""

    left: int
    middle: int
    width: int
    height: int
    font: int

    @property
    def capacity(self) -> int:
        return int(self.width / (_GLYPH_WIDTH * self.font))

    @property
    def move_to_start(self) -> str:
        return f"1 0 0 1 {self.left} {self.middle - 0.3 * self.font:g} Tm"


_CELLS = {
    name: _TextBox(
        left + _PADDING,
        _ROW_HEIGHT // 2,
        width - 2 * _PADDING,
        _ROW_HEIGHT - 2,
        _LINE_FONT,
    )
    for name, left, width in zip(
        LINE_COLUMNS, accumulate(_COLUMN_WIDTHS, initial=0), _COLUMN_WIDTHS
    )
}


def _draw_free_text(text: Column, box: _TextBox, label: Column) -> Column:
    """Draw arbitrary text in a box, skipping escaping and wrapping for short, plain ASCII."""
    is_simple = text.rlike(rf"\A[ -~&&[^()\\]]{{0,{box.capacity}}}\z")
    simple_commands = _concat(f"{box.move_to_start}(", text, ")Tj\n")
    return when(is_simple, simple_commands).when(
        text.isNotNull(), _draw_wrapped_text(text, box, label)
    )


def _sanitize_text(text: Column) -> Column:
    """Replace whitespace with spaces, and characters outside printable Latin-1 with code points."""

    def escape_token(token: Column) -> Column:
        return when(token.rlike(_SUPPORTED_CHAR_PATTERN), token).otherwise(
            format_string("[U+%04X]", F.ascii(token))
        )

    tokens = regexp_extract_all(
        regexp_replace(text, r"\s", " "), lit(f"(?s){_SUPPORTED_CHAR_PATTERN}+|."), 0
    )
    return array_join(transform(tokens, escape_token), "")


def _draw_text_rows(sanitized: Column, row_length: int, prefix: str = "") -> Column:
    rows = regexp_extract_all(sanitized, lit(f".{{1,{row_length}}}"), 0)
    hex_rows = transform(rows, lambda row: F.hex(encode(row, "ISO-8859-1")))
    return _concat(f"{prefix}<", array_join(hex_rows, f">'{prefix}<"), ">'")


def _draw_wrapped_text(text: Column, box: _TextBox, label: Column) -> Column:
    """Draw wrapped text in a smaller font, moving any overflow to a note prefixed with ``label``.

    The original text is attached as ``ActualText`` so it can be searched and copied.
    """
    font_size = max(NOTE_FONT_SIZE, box.font - 2)
    row_length = int(box.width / (_GLYPH_WIDTH * font_size))
    max_rows = box.height // font_size
    inline_length = row_length * max_rows - len(_CONTINUATION_MARKER)

    def draw(sanitized: Column) -> Column:
        overflows = length(sanitized) > row_length * max_rows
        box_text = when(
            overflows,
            _concat(F.left(sanitized, lit(inline_length)), _CONTINUATION_MARKER),
        ).otherwise(sanitized)
        note = _concat(
            label,
            f": {_CONTINUATION_MARKER}",
            substr(sanitized, lit(inline_length + 1)),
        )
        note_rows = _draw_text_rows(
            note, int(_TABLE_WIDTH / (_GLYPH_WIDTH * NOTE_FONT_SIZE)), NOTE_MARKER
        )
        return format_string(
            f"/Span<</ActualText<%s>>>BDC/Mono {font_size} Tf {font_size} TL "
            f"1 0 0 1 {box.left} %.1f Tm%s EMC/Mono {box.font} Tf%s\n",
            F.hex(encode(text, "UTF-16")),
            box.middle + font_size * (ceil(length(box_text) / row_length) / 2 + 0.2),
            _draw_text_rows(box_text, row_length),
            when(overflows, note_rows).otherwise(""),
        )

    # Bind the sanitized text to a lambda argument so it is evaluated only once.
    return transform(array(_sanitize_text(text)), draw)[0]


def _draw_cell(name: str) -> Column:
    box = _CELLS[name]
    if name in _FREE_TEXT_COLUMNS:
        label = format_string(f"NO %d, {LINE_HEADERS[name]}", "line_no")
        return _draw_free_text(col(name), box, label)
    # Numbers, dates and times need no escaping. Long values are scaled horizontally to fit.
    text = col(name).cast("string")
    aligned = lpad(text, box.capacity, " ") if name == "amount_text" else text
    scale_percent = floor(100 * box.capacity / length(text))
    scaled = format_string(
        f"{box.move_to_start} %d Tz(%s)Tj 100 Tz\n", scale_percent, text
    )
    unscaled = _concat(f"{box.move_to_start}(", aligned, ")Tj\n")
    return when(length(text) > box.capacity, scaled).when(text.isNotNull(), unscaled)


def _draw_label(text: str, left: int, baseline: int, font_size: int) -> str:
    return f"/Bold {font_size} Tf 1 0 0 1 {left} {baseline} Tm({text})Tj\n"


def _draw_column_headers() -> str:
    background = f"0.243 0.373 0.541 rg 0 0 {_TABLE_WIDTH} {_ROW_HEIGHT} re f"
    labels = " ".join(
        f"{_CELLS[name].move_to_start}({text})Tj" for name, text in LINE_HEADERS.items()
    )
    return f"{_NEXT_ROW} {background} 0.96 g BT/Bold 6.5 Tf {labels} ET 0 g\n"


@built_once
def draw_customer_section() -> Column:
    """Draw the first page's customer details from the header columns, then move to the table."""
    height = (PAGE_LINES - FIRST_PAGE_LINES) * _ROW_HEIGHT
    field_width, field_height = _TABLE_WIDTH // 2, 42
    commands = ["BT", _draw_label(CUSTOMER_TITLE, 0, -_TITLE_FONT, _TITLE_FONT)]
    for index, (name, label) in enumerate(HEADER_LABELS.items()):
        left = index % 2 * field_width
        top = -field_height * (1 + index // 2)
        box = _TextBox(
            left, middle=top - 14, width=field_width - 12, height=22, font=_HEADER_FONT
        )
        commands += [
            _draw_label(f"{label}:", left, top, _HEADER_FONT),
            f"/Mono {_HEADER_FONT} Tf ",
            _draw_free_text(col(name), box, lit(label)),
        ]
    commands.append(_draw_label(LINES_TITLE, 0, _TITLE_FONT - height, _TITLE_FONT))
    return _concat(*commands, f"ET 1 0 0 1 0 -{height} cm\n")


def draw_page_top(customer_section: Column) -> Column:
    """Draw the page header. ``customer_section`` is null after the first page."""
    origin = f"1 0 0 1 {(PAGE_WIDTH - _TABLE_WIDTH) / 2:g} {PAGE_HEIGHT - _TOP_MARGIN} cm 0.5 G 0.3 w\n"
    return _concat(origin, customer_section, _draw_column_headers())


@built_once
def draw_line() -> Column:
    """Draw one table row from the statement line columns."""
    row_start = (
        f"{_NEXT_ROW} 0 0 {_TABLE_WIDTH} {_ROW_HEIGHT} re S BT/Mono {_LINE_FONT} Tf\n"
    )
    return _concat(row_start, *map(_draw_cell, LINE_COLUMNS), "ET\n")


def draw_footer(footer: Column) -> Column:
    """Draw the footer below the document's last line."""
    return _concat(f"BT/Mono {_HEADER_FONT} Tf 0 -16 Td(", footer, ")Tj ET\n")
