"""Per-cell transforms: projections and scalar conversions that never remove a row.

Each function takes and returns a DataFrame, so they chain with
``df.transform``.  Each is a single projection of built-in expressions; Catalyst
collapses consecutive projections and prunes unused columns down to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import cells
from ..spec import CleaningSpec, SpecError


def require_columns(df: DataFrame, names: list[str]) -> None:
    """Fail before any job runs when ``df`` lacks one of ``names``."""
    missing = [c for c in names if c not in df.columns]
    if missing:
        raise SpecError([(c, "missing_column") for c in missing])


def drop_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Remove ``names``; a name the table lacks is an error, not a no-op."""
    require_columns(df, names)
    return df.drop(*names)


def drop_spec_columns(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Remove the columns the rules mark for dropping."""
    return drop_columns(df, spec.dropped)


def select_column_group(df: DataFrame, spec: CleaningSpec, role: str, keep: list[str] | None = None) -> DataFrame:
    """Project ``keep`` (by default the key) and the columns of one role, in position order."""
    keep = [spec.key_column] if keep is None else keep
    cols = spec.columns(role)
    require_columns(df, keep + cols)
    return df.select(*keep, *cols)


def _replace(df: DataFrame, exprs: dict) -> DataFrame:
    return df.withColumns(exprs) if exprs else df


def scan_tokens_to_null(df: DataFrame, spec: CleaningSpec, names: list[str] | None = None) -> DataFrame:
    """Null every cell of ``names`` (default: all spec columns) equal to a scan token."""
    names = spec.survey if names is None else names
    require_columns(df, names)
    return _replace(df, {c: cells.scan_null(c, spec) for c in names})


def coerce_numeric(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Numeric columns to doubles; padding allowed, anything unparsable null, no range check."""
    require_columns(df, spec.numeric)
    return _replace(
        df, {c: cells.parse_number(cells.strip_edges(cells.scan_null(c, spec))) for c in spec.numeric}
    )


def normalize_text(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Text columns stripped at both ends and lower-cased; sentinels are kept here."""
    require_columns(df, spec.text)
    return _replace(df, {c: cells.normalise(cells.scan_null(c, spec)) for c in spec.text})


def encode_binary(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Yes/no columns to their codes as nullable bigints; anything else null."""
    require_columns(df, spec.binary)
    return _replace(
        df, {c: cells.binary_code(cells.normalise(cells.scan_null(c, spec)), spec) for c in spec.binary}
    )


def sentinels_to_null(df: DataFrame, spec: CleaningSpec, names: list[str] | None = None) -> DataFrame:
    """Null normalised text cells that are wholly a placeholder such as 'nan' or '?'."""
    names = spec.text if names is None else names
    require_columns(df, names)
    return _replace(df, {c: cells.drop_sentinel(c, spec) for c in names})


def mask_out_of_range(df: DataFrame, spec: CleaningSpec) -> DataFrame:
    """Null numeric values outside their closed valid range; bounds are valid."""
    require_columns(df, spec.numeric)
    return _replace(df, {c: cells.in_range(c, *spec.bounds(c)) for c in spec.numeric})


def text_cells(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` with those of ``names`` that hold other types as text, as the cell rules judge text."""
    return _replace(df, {c: F.col(c).cast("string") for c in names if df.schema[c].dataType.typeName() != "string"})


def type_columns(df: DataFrame, spec: CleaningSpec, keep: list[str] | None = None, ranges: bool = True) -> DataFrame:
    """Give every kept column its clean type and drop the 'drop' columns.

    ``keep`` lists the non-survey columns to carry along (default: every
    column the spec does not name).  Bad cells become null; nothing is filled.
    Without ``ranges``, numbers outside their valid range stay.
    Typing runs as three projections (strip, then parse or lower-case, then
    judge) so that each regular expression runs once per cell.
    """
    require_columns(df, spec.kept)
    named = set(spec.survey)
    keep = [c for c in df.columns if c not in named] if keep is None else keep
    kept = spec.kept
    texts = text_cells(df.select(*dict.fromkeys([*keep, *kept])), kept)
    stripped = texts.select(*keep, *[cells.strip_edges(cells.scan_null(c, spec)).alias(c) for c in kept])
    parsed = stripped.select(
        *keep,
        *[
            (cells.parse_plain(c) if spec.role_of(c) == "numeric" else F.lower(F.col(c))).alias(c)
            for c in kept
        ],
    )
    out = []
    for c in kept:
        role = spec.role_of(c)
        if role == "numeric":
            out.append(cells.in_range(cells.finite(c), *(spec.bounds(c) if ranges else (None, None))).alias(c))
        elif role == "binary":
            out.append(cells.binary_code(c, spec).alias(c))
        else:
            out.append(cells.drop_sentinel(c, spec).alias(c))
    return parsed.select(*keep, *out)


def judge_cells(df: DataFrame, spec: CleaningSpec, names: list[str], keep: list[str]) -> DataFrame:
    """Each cell of ``names`` as a struct of its raw text and the first issue typing finds.

    Like :func:`type_columns`, the judgement runs as staged projections so
    that each regular expression runs once per cell.
    """
    require_columns(df, names + keep)
    raw = {c: f"_raw_{c}" for c in names}
    s1 = df.select(
        *keep,
        *[F.col(c).alias(raw[c]) for c in names],
        *[cells.strip_edges(cells.scan_null(c, spec)).alias(c) for c in names],
    )
    s2 = s1.select(
        *keep,
        *raw.values(),
        *[F.col(c).isNull().alias(f"_miss_{c}") for c in names],
        *[F.lower(F.col(c)).alias(f"_low_{c}") for c in names],
        *[cells.parse_plain(c).alias(f"_num_{c}") for c in names if spec.role_of(c) == "numeric"],
    )
    out = []
    for c in names:
        role = spec.role_of(c)
        low = F.col(f"_low_{c}")
        e = F.when(F.col(f"_miss_{c}"), F.lit("scan_missing")).when(low.isin(list(spec.sentinels)), F.lit("sentinel"))
        if role == "numeric":
            v = F.col(f"_num_{c}")
            e = e.when(cells.finite(v).isNull(), F.lit("unparsable")).when(
                cells.in_range(v, *spec.bounds(c)).isNull(), F.lit("out_of_range")
            )
        elif role == "binary":
            e = e.when(cells.binary_code(low, spec).isNull(), F.lit("not_yes_no"))
        out.append(F.struct(F.col(raw[c]).alias("raw"), e.otherwise(F.lit("valid")).alias("issue")).alias(c))
    return s2.select(*keep, *out)


def one_per_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per key.  Rows that share a key must be exact copies.

    Because copies are exact, a distinct over the row is one row per key; it
    runs as a hash aggregate with map-side combining, where a keyed
    ``dropDuplicates`` would sort every row twice.
    """
    return df.distinct()


def numeric_nan_to_null(df: DataFrame, names: list[str]) -> DataFrame:
    """Treat NaN in double columns as null, so it is neither counted nor ranked."""
    return _replace(df, {c: cells.nan_to_null(c) for c in names})


def unpivot_values(df: DataFrame, ids: list[str], names: list[str], cast: str) -> DataFrame:
    """Long form (ids..., column_name, value) of ``names``, each cast to ``cast``."""
    casted = df.select(*ids, *[F.col(c).cast(cast).alias(c) for c in names])
    return casted.unpivot(ids, names, "column_name", "value")
