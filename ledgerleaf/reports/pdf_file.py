"""Serialize page drawing commands into PDF objects and a cross-reference (xref) stream.

Each logical page becomes one physical page, or *sheet*, plus extra sheets if its notes overflow the
footer. A file has three regions: the sheet objects, the page tree and the xref stream. Numbers are
fixed-width, so a task can write its part of each region from the preceding sheet and byte counts.
"""

import re
import struct
import zlib
from collections.abc import Sequence
from typing import NamedTuple

# US Letter page size, in points.
PAGE_WIDTH, PAGE_HEIGHT = 612, 792

# Each note row is embedded in the drawing commands as a PDF comment with this prefix.
NOTE_MARKER = "\n%note "
NOTE_FONT_SIZE = 6

_NOTE_ROW = re.compile(re.escape(NOTE_MARKER).encode() + rb"(.*)")
_NOTE_ROWS_AT_FOOT, _NOTE_ROWS_ON_SHEET = 9, 97
_NOTES_TEMPLATE = b"BT/Mono %d Tf 7 TL 24 %%d Td\n%%b\nET\n" % NOTE_FONT_SIZE
_FOOT_TOP, _SHEET_TOP = 85, 736

_CATALOG, _TREE, _STAMP, _INDEX, _FIRST_SHEET = range(1, 6)
_SIGNATURE = b"%PDF-1.5\n"
_PAGE_BOX = b"[0 0 %d %d]" % (PAGE_WIDTH, PAGE_HEIGHT)
# Font resources available to drawing commands: /Bold and /Mono.
_FONTS = (
    b"/Font<</Bold<</Type/Font/Subtype/Type1/BaseFont/Helvetica-Bold>>"
    b"/Mono<</Type/Font/Subtype/Type1/BaseFont/Courier/Encoding/WinAnsiEncoding>>>>"
)
_CATALOG_OBJECT = b"%d 0 obj\n<</Type /Catalog /Pages %d 0 R>>\nendobj\n" % (
    _CATALOG,
    _TREE,
)
_PAGE_OBJECT = (
    b"%%-10d 0 obj\n<</Type /Page /Parent %d 0 R /Contents %%10d 0 R>>\nendobj\n"
    % _TREE
)
_STREAM_OBJECT = b"%-10d 0 obj\n<<%b/Filter/FlateDecode/Length %10d>>\nstream\n%b\nendstream\nendobj\n"
_SHEET_OVERHEAD = len(_PAGE_OBJECT % (0, 0) + _STREAM_OBJECT % (0, b"", 0, b""))
_PAGE_REFERENCE = b"%10d 0 R\n"
_INDEX_ENTRY = ">BQB"
_INDEX_ENTRY_BYTES = struct.calcsize(_INDEX_ENTRY)


class Extent(NamedTuple):
    """A sheet count and the total size in bytes of those sheets' compressed content streams."""

    sheets: int = 0
    size: int = 0


def render_sheets(page: bytes) -> list[bytes]:
    """Render a page with its watermark and notes as one compressed content stream per sheet."""
    note_rows = _NOTE_ROW.findall(page)
    streams = [page]
    if note_rows:
        footnotes = _NOTES_TEMPLATE % (
            _FOOT_TOP,
            b"\n".join(note_rows[:_NOTE_ROWS_AT_FOOT]),
        )
        streams = [b"q %b Q\n%b" % (_NOTE_ROW.sub(b"", page), footnotes)]
    for start in range(_NOTE_ROWS_AT_FOOT, len(note_rows), _NOTE_ROWS_ON_SHEET):
        overflow_rows = note_rows[start : start + _NOTE_ROWS_ON_SHEET]
        streams.append(_NOTES_TEMPLATE % (_SHEET_TOP, b"\n".join(overflow_rows)))
    return [zlib.compress(b"/Stamp Do\n" + stream, 3) for stream in streams]


def _build_watermark_object(stamp: int) -> bytes:
    """Build a form XObject that tiles ``stamp`` across a sheet in faint grey at 30 degrees."""
    column_count = 7
    row_count = 13
    step_x = 140
    step_y = 80
    row = b"(%d)Tj %d 0 Td" % (stamp, step_x) * column_count + b" %d %d Td\n" % (
        -column_count * step_x,
        step_y,
    )
    preamble = b"/Faint gs 0.5 g BT/Bold 18 Tf 0.866 -0.5 0.5 0.866 -340 215 Tm\n"
    stream = zlib.compress(preamble + row * row_count + b"ET\n", 3)
    resources = _FONTS + b"/ExtGState<</Faint<</ca 0.08>>>>"
    form = b"/Type/XObject/Subtype/Form/BBox%b/Resources<<%b>>" % (_PAGE_BOX, resources)
    return _STREAM_OBJECT % (_STAMP, form, len(stream), stream)


def build_file_regions(
    sheets: Sequence[bytes],
    stamp: int,
    before: Extent = Extent(),
    total: Extent | None = None,
) -> list[bytes]:
    """Build each file region's bytes for consecutive ``sheets``, by default the entire file."""
    total = total or Extent(len(sheets), sum(map(len, sheets)))
    header = _SIGNATURE + _CATALOG_OBJECT + _build_watermark_object(stamp)
    tree_start = b"%d 0 obj\n<</Type /Pages /Count %d /Kids [\n" % (_TREE, total.sheets)
    resources = b"%b/XObject<</Stamp %d 0 R>>" % (_FONTS, _STAMP)
    tree_end = b"] /MediaBox %b /Resources <<%b>> >>\nendobj\n" % (_PAGE_BOX, resources)
    tree_offset = len(header) + total.size + total.sheets * _SHEET_OVERHEAD
    xref_offset = (
        tree_offset
        + len(tree_start)
        + total.sheets * len(_PAGE_REFERENCE % 0)
        + len(tree_end)
    )

    objects, page_tree, xref = [], [], []
    if not before.sheets:
        entry_count = _FIRST_SHEET + 2 * total.sheets
        xref_start = b"%d 0 obj\n<</Type /XRef /Size %d /Root %d 0 R " % (
            _INDEX,
            entry_count,
            _CATALOG,
        )
        xref_start += b"/W [1 8 1] /Length %d>>\nstream\n" % (
            entry_count * _INDEX_ENTRY_BYTES
        )
        fixed_offsets = [
            0,
            len(_SIGNATURE),
            tree_offset,
            len(_SIGNATURE + _CATALOG_OBJECT),
            xref_offset,
        ]
        objects, page_tree = [header], [tree_start]
        xref = [
            xref_start,
            *(
                struct.pack(_INDEX_ENTRY, offset > 0, offset, 0)
                for offset in fixed_offsets
            ),
        ]

    offset = len(header) + before.size + before.sheets * _SHEET_OVERHEAD
    for sheet_index, sheet in enumerate(sheets, before.sheets):
        object_no = _FIRST_SHEET + 2 * sheet_index
        page_tree.append(_PAGE_REFERENCE % object_no)
        contents = _STREAM_OBJECT % (object_no + 1, b"", len(sheet), sheet)
        for body in (_PAGE_OBJECT % (object_no, object_no + 1), contents):
            objects.append(body)
            xref.append(struct.pack(_INDEX_ENTRY, 1, offset, 0))
            offset += len(body)

    if before.sheets + len(sheets) == total.sheets:
        page_tree.append(tree_end)
        xref.append(b"\nendstream\nendobj\nstartxref\n%d\n%%%%EOF\n" % xref_offset)
    return [b"".join(region) for region in (objects, page_tree, xref)]
