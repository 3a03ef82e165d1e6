"""The cleaning recipe as a chain of DataFrame steps.

Order matters and follows the recipe: drop, type (parse numbers, code yes/no,
normalise text, null placeholders, mask ranges), fit fills on all typed
records, fill, then remove duplicates keeping the first line in file order.
Filling comes before deduplication, so duplicates weigh on the fills and
filling can create duplicates.

Plan shape: one narrow projection of the raw scan (the dropped column is
pruned at the scan), one shuffle on the record key that lands each record once,
the fit aggregates over the typed table, and one shuffle on the kept columns
for deduplication.  The typed table can be written once to the run folder so
that fitting and filling read compact typed columns instead of re-parsing text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedup import keep_first
from ..operators.impute import apply_fills, fit_fills
from ..operators.transforms import one_per_key, type_columns
from ..sources.tables import LINE_COLUMNS, SurveyInput
from ..spec import CleaningSpec


def line_columns(df: DataFrame, spec: CleaningSpec) -> list[str]:
    """The key, the order columns and the other columns of ``df`` that describe a line, not an answer."""
    wanted = dict.fromkeys([spec.key_column, *spec.order_columns, *(c for c in LINE_COLUMNS if c in df.columns)])
    return [c for c in wanted if c not in spec.kept]


def unique_records(inp: SurveyInput, columns: list[str] | None = None) -> DataFrame:
    """Raw lines with each record once; replayed lines are exact copies and collapse.

    ``columns`` (the key is always kept) narrows the rows before the shuffle,
    so a job that reads a few columns does not hash or move the others.
    """
    key = inp.spec.key_column
    raw = inp.raw if columns is None else inp.raw.select(key, *[c for c in columns if c != key])
    return one_per_key(raw, key)


def typed_records(inp: SurveyInput) -> DataFrame:
    """Each record once, with line columns and the kept columns typed, before filling."""
    spec = inp.spec
    # Land each record once first: the typing then runs after the shuffle, in
    # as many tasks as there are shuffle partitions, whatever the file layout.
    lines = line_columns(inp.raw, spec)
    records = one_per_key(inp.raw.select(*lines, *spec.kept), spec.key_column)
    return type_columns(records, spec, keep=lines)


def typed_survey(inp: SurveyInput) -> DataFrame:
    """``record_id`` and the typed kept columns."""
    return typed_records(inp).select(inp.spec.key_column, *inp.spec.kept)


@dataclass
class Cleaned:
    """The outcome of the recipe: typed records, fill values and clean rows."""

    typed: DataFrame
    fills: dict
    rows: DataFrame
    spec: CleaningSpec

    @property
    def clean(self) -> DataFrame:
        """The clean table: the key and the kept columns."""
        return self.rows.select(self.spec.key_column, *self.spec.kept)


def clean(inp: SurveyInput, typed: DataFrame | None = None, fills: dict | None = None, lines: bool = True, **kw) -> Cleaned:
    """Fit fills over all typed records, fill, and keep the first of each duplicate set.

    ``typed`` may be a stored copy of :func:`typed_records`; ``fills`` may be
    fill values fitted earlier, in which case nothing is refitted.  Without
    ``lines`` the rows keep only the key and order columns of their lines, so
    that the others aren't shuffled.
    """
    spec = inp.spec
    # Fitting reads the typed records several times; keep them after the first pass.
    typed = typed_records(inp).persist() if typed is None else typed
    fills = fit_fills(typed, spec, **kw) if fills is None else fills
    filled = apply_fills(typed, spec, fills)
    order = list(spec.order_columns)
    carry = [c for c in (line_columns(typed, spec) if lines else [spec.key_column]) if c not in order]
    # Profiles read the clean rows several times; keep them after the first pass.
    rows = keep_first(filled, spec.kept, order=order, carry=carry).persist()
    return Cleaned(typed, fills, rows, spec)


def clean_table(raw: DataFrame, spec, fills: dict | None = None) -> DataFrame:
    """The whole recipe on any table under ``spec``: key and clean kept columns.

    The table needs the spec's key column and order columns besides the
    columns the spec names; the rules are checked before any data is read.
    Columns that aren't text are judged as the text that Spark writes for them.
    """
    spec.check(raw.columns)
    return clean(SurveyInput(raw, spec), fills=fills).clean


def filled_records(inp: SurveyInput, cleaned: Cleaned) -> DataFrame:
    """Every typed record with its nulls filled, before duplicates are removed."""
    return apply_fills(cleaned.typed, inp.spec, cleaned.fills)


def site_of(c: str = "site_code"):
    """Collection site: trimmed of white space and upper-cased; null stays null."""
    from ..functions.cells import strip_edges

    return F.upper(strip_edges(c))
