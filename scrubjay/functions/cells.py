"""Column expressions that judge and convert one raw text cell.

Everything here returns a :class:`pyspark.sql.Column` built from Spark's own
expressions, so the work stays in the JVM, inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..spec import CleaningSpec

# White space that Python's ``str.strip`` removes: ASCII blanks, the
# information separators 0x1C-0x1F, NEL, the no-break space and the Unicode
# space separators.
WHITE_SPACE = (
    "\\t\\n\\x0B\\f\\r \\x1C-\\x1F\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
EDGE_SPACE = f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$"

# A plain decimal number: optional sign, ASCII digits with an optional point,
# optional exponent.  '1e2', '.5', '+4' and '023.0' qualify; 'inf', 'NaN',
# '1,75', '0x1p3' and '1d' do not.
NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"

INFINITY = float("inf")


def col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scan_null(c: Column | str, spec: CleaningSpec) -> Column:
    """Null a raw cell that is null or exactly a scan token (case and spaces count)."""
    c = col(c)
    return F.when(~c.isin(list(spec.scan_tokens)), c)


# The same white space as single characters, to test the ends of a cell cheaply.
WHITE_CHARS = (
    ["\t", "\n", "\x0b", "\x0c", "\r", " ", "\x1c", "\x1d", "\x1e", "\x1f", "\x85", "\xa0", "\u1680"]
    + [chr(c) for c in range(0x2000, 0x200B)]
    + ["\u2028", "\u2029", "\u202f", "\u205f", "\u3000"]
)


def strip_edges(c: Column | str) -> Column:
    """Remove Unicode white space at both ends, as Python's ``str.strip``.

    The regular expression runs only on cells whose first or last character
    is white space; most cells are returned as they are.
    """
    c = col(c)
    ends = F.substring(c, 1, 1).isin(WHITE_CHARS) | F.substring(c, -1, 1).isin(WHITE_CHARS)
    return F.when(ends, F.regexp_replace(c, EDGE_SPACE, "")).otherwise(c)


def normalise(c: Column | str) -> Column:
    """Strip both ends and lower-case; nulls stay null."""
    return F.lower(strip_edges(c))


def parse_number(stripped: Column | str) -> Column:
    """The double a stripped cell writes, or null when it is not a plain decimal number.

    Never NaN and never infinite: an exponent too large for a double is null too.
    """
    s = col(stripped)
    v = s.try_cast("double")
    return F.when(s.rlike(NUMBER) & (F.abs(v) < F.lit(INFINITY)), v)


def parse_plain(stripped: Column | str) -> Column:
    """The double a stripped cell writes when it is a plain decimal number, else null.

    May be infinite for a huge exponent; :func:`finite` removes that.
    """
    s = col(stripped)
    return F.when(s.rlike(NUMBER), s.try_cast("double"))


def finite(v: Column | str) -> Column:
    """Null out infinities, keep every finite double."""
    v = col(v)
    return F.when(F.abs(v) < F.lit(INFINITY), v)


def in_range(v: Column | str, lo: float | None, hi: float | None) -> Column:
    """Keep a value inside the closed range [lo, hi]; null it otherwise."""
    v = col(v)
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (v >= F.lit(lo))
    if hi is not None:
        cond = cond & (v <= F.lit(hi))
    return F.when(cond, v)


def binary_code(normalised: Column | str, spec: CleaningSpec) -> Column:
    """The code of a normalised yes/no answer, or null for anything else."""
    n = col(normalised)
    out = None
    for token, code in spec.binary_codes:
        out = (F.when(n == token, F.lit(code)) if out is None else out.when(n == token, F.lit(code)))
    if out is None:
        return F.lit(None).cast("long")
    return out.cast("long")


def drop_sentinel(normalised: Column | str, spec: CleaningSpec) -> Column:
    """Null a normalised text value that is wholly a placeholder."""
    n = col(normalised)
    return F.when(~n.isin(list(spec.sentinels)), n)


def typed_cell(raw: Column | str, name: str, spec: CleaningSpec) -> Column:
    """The clean, typed value of one raw cell of column ``name``, before filling."""
    role = spec.role_of(name)
    c = scan_null(raw, spec)
    if role == "numeric":
        lo, hi = spec.bounds(name)
        return in_range(parse_number(strip_edges(c)), lo, hi)
    if role == "binary":
        return binary_code(normalise(c), spec)
    if role == "text":
        return drop_sentinel(normalise(c), spec)
    raise ValueError(f"column {name} has role {role}; only kept columns are typed")


def nan_to_null(v: Column | str) -> Column:
    """NaN is not a value: turn it into null for inputs already held as doubles."""
    return F.nanvl(col(v), F.lit(None).cast("double"))


def as_text(v: Column | str, role: str) -> Column:
    """A typed value as text: binary codes as '0'/'1', text unchanged."""
    v = col(v)
    return v.cast("string") if role != "text" else v


def issue(raw: Column | str, name: str, spec: CleaningSpec) -> Column:
    """The first issue that typing finds in a raw cell.

    'scan_missing', 'sentinel', 'unparsable' (numeric), 'not_yes_no' (binary),
    'out_of_range' (numeric) or 'valid'.
    """
    role = spec.role_of(name)
    r = col(raw)
    c = scan_null(r, spec)
    n = normalise(c)
    out = F.when(c.isNull(), F.lit("scan_missing")).when(
        n.isin(list(spec.sentinels)), F.lit("sentinel")
    )
    if role == "numeric":
        v = parse_number(strip_edges(c))
        lo, hi = spec.bounds(name)
        out = out.when(v.isNull(), F.lit("unparsable")).when(
            in_range(v, lo, hi).isNull(), F.lit("out_of_range")
        )
    elif role == "binary":
        out = out.when(binary_code(n, spec).isNull(), F.lit("not_yes_no"))
    return out.otherwise(F.lit("valid"))


ISSUES = ("scan_missing", "sentinel", "unparsable", "not_yes_no", "out_of_range", "valid")
INVALID_ISSUES = ("sentinel", "unparsable", "not_yes_no", "out_of_range")


HOUR_MICROS = 3_600_000_000


def lag_hours(received: str = "received_at", answered: str = "answered_at"):
    """Hours on the clock from answering to receipt, fractional, in any time zone; null without an answer time."""
    lag = F.col(received).cast("timestamp_ntz") - F.col(answered).cast("timestamp_ntz")
    days, hours, minutes = (F.extract(F.lit(part), lag).cast("long") for part in ("DAY", "HOUR", "MINUTE"))
    seconds = F.extract(F.lit("SECOND"), lag)
    micros = ((days * 24 + hours) * 60 + minutes) * 60_000_000 + (seconds * 1_000_000).cast("long")
    return micros / F.lit(HOUR_MICROS)
