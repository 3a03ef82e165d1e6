"""Column expressions: cell judgement, conversion and row serialisation."""

from .cells import (
    EDGE_SPACE,
    INVALID_ISSUES,
    ISSUES,
    NUMBER,
    as_text,
    binary_code,
    drop_sentinel,
    in_range,
    issue,
    nan_to_null,
    normalise,
    parse_number,
    scan_null,
    strip_edges,
    typed_cell,
)
from .serial import fingerprint_aggs, row_digest, serial_form

__all__ = [
    "EDGE_SPACE",
    "INVALID_ISSUES",
    "ISSUES",
    "NUMBER",
    "as_text",
    "binary_code",
    "drop_sentinel",
    "fingerprint_aggs",
    "in_range",
    "issue",
    "nan_to_null",
    "normalise",
    "parse_number",
    "row_digest",
    "scan_null",
    "serial_form",
    "strip_edges",
    "typed_cell",
]
