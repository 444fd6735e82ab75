"""Minimal PDF reader for validating file structure and extracting text."""

import re
import struct
import zlib

# Match a literal string value, the hex-encoded lines of a wrapped value, or the lines of notes.
_TEXT_PATTERN = re.compile(rb"\(([^()]*)\)Tj|Tm((?:<[0-9A-F]+>')+)")
_NOTE_ROW_PATTERN = re.compile(rb"\n<([0-9A-F]+)>'")


def _decode_stream(body):
    header = re.search(rb"/Length +(\d+)>>\nstream\n", body)
    end = header.end() + int(header[1])
    assert body[end:].startswith(b"\nendstream")
    data = body[header.end() : end]
    return zlib.decompress(data) if b"/FlateDecode" in body[: header.end()] else data


def _parse_objects(pdf_bytes):
    """Return objects keyed by number, located via the cross-reference stream as in a PDF viewer."""
    assert pdf_bytes.startswith(b"%PDF-")
    xref = pdf_bytes[int(re.search(rb"startxref\n(\d+)\n%%EOF\n$", pdf_bytes)[1]) :]
    offsets = [
        offset for _, offset, _ in struct.iter_unpack(">BQB", _decode_stream(xref))
    ]
    assert int(re.search(rb"/Size (\d+)", xref)[1]) == len(offsets)
    end_offsets = dict(zip(sorted(offsets), [*sorted(offsets)[1:], len(pdf_bytes)]))
    objects = {
        number: pdf_bytes[offset : end_offsets[offset]]
        for number, offset in enumerate(offsets)
        if number
    }
    assert all(
        re.match(rb"%d +0 obj\n" % number, body) for number, body in objects.items()
    )
    return objects


def _resolve_reference(objects, body, key):
    return objects[int(re.search(rb"/%b +(\d+) 0 R" % key, body)[1])]


def extract_content_streams(pdf_bytes):
    """Return the stamp's content stream and the list of page content streams."""
    objects = _parse_objects(pdf_bytes)
    page_tree = _resolve_reference(
        objects, _resolve_reference(objects, pdf_bytes, b"Root"), b"Pages"
    )
    assert b"/MediaBox [0 0 612 792]" in page_tree
    page_refs = re.findall(
        rb"(\d+) 0 R", re.search(rb"/Kids \[(.*?)\]", page_tree, re.DOTALL)[1]
    )
    assert int(re.search(rb"/Count (\d+)", page_tree)[1]) == len(page_refs)
    page_streams = [
        _decode_stream(_resolve_reference(objects, objects[int(page_ref)], b"Contents"))
        for page_ref in page_refs
    ]
    assert all(stream.startswith(b"/Stamp Do\n") for stream in page_streams)
    return (
        _decode_stream(_resolve_reference(objects, page_tree, b"Stamp")),
        page_streams,
    )


def _decode_hex_string(hex_string):
    return bytes.fromhex(re.sub(rb"[<>']", b"", hex_string).decode()).decode("latin-1")


def extract_page_texts(path):
    """Return each page's text values in drawing order, excluding notes and pages without values."""
    page_matches = map(
        _TEXT_PATTERN.findall, extract_content_streams(path.read_bytes())[1]
    )
    return [
        [
            _decode_hex_string(hex_lines) or literal.decode()
            for literal, hex_lines in matches
        ]
        for matches in page_matches
        if matches
    ]


def extract_note_text(path):
    """Return the concatenated lines of all notes in the file."""
    return _decode_hex_string(
        b"".join(
            _NOTE_ROW_PATTERN.findall(
                b"".join(extract_content_streams(path.read_bytes())[1])
            )
        )
    )
