"""Cleaning rules: which role each column plays and how its cells are judged.

A :class:`CleaningSpec` is a small, frozen description of a raw text table:
the role of every column (numeric, binary, text or drop), the closed valid
range of numeric columns, the fill strategy, the missing-value spellings and
the yes/no codes.  It is built from three rule tables (``column_spec``,
``null_tokens`` and ``binary_codes``) or from the :data:`SURVEY_PRESET`, and it
drives every operator of the library, so the operators work on any table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ROLES = ("numeric", "binary", "text", "drop")

# Spellings that the CSV reader of the original workflow treats as missing.
# A raw cell equal to one of them, exactly and case-sensitively, is null.
DEFAULT_SCAN_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Placeholders that the cleaning step replaces by null once a text cell is
# stripped and lower-cased.
DEFAULT_SENTINELS = ("nan", "?", "error", "invalid", "n/a", "null")

# The yes/no encoding of binary answers.
DEFAULT_BINARY_CODES = (("yes", 1), ("no", 0))


@dataclass(frozen=True)
class ColumnRule:
    """The rule for one column of the raw table."""

    name: str
    role: str
    min_value: float | None = None
    max_value: float | None = None
    fill: str | None = None
    position: int = 0


@dataclass(frozen=True)
class CleaningSpec:
    """Column roles, valid ranges, missing-value spellings and yes/no codes."""

    rules: tuple[ColumnRule, ...]
    scan_tokens: tuple[str, ...] = DEFAULT_SCAN_TOKENS
    sentinels: tuple[str, ...] = DEFAULT_SENTINELS
    binary_codes: tuple[tuple[str, int], ...] = DEFAULT_BINARY_CODES
    order_columns: tuple[str, ...] = ("source_file", "line_no")
    key_column: str = "record_id"
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    # -- column groups -------------------------------------------------
    def _ordered(self) -> list[ColumnRule]:
        return sorted(self.rules, key=lambda r: r.position)

    def columns(self, role: str) -> list[str]:
        """Columns of one role, in position order."""
        return [r.name for r in self._ordered() if r.role == role]

    @property
    def numeric(self) -> list[str]:
        return self.columns("numeric")

    @property
    def binary(self) -> list[str]:
        return self.columns("binary")

    @property
    def text(self) -> list[str]:
        return self.columns("text")

    @property
    def dropped(self) -> list[str]:
        return self.columns("drop")

    @property
    def kept(self) -> list[str]:
        """Columns kept by cleaning, in position order."""
        return [r.name for r in self._ordered() if r.role in ("numeric", "binary", "text")]

    @property
    def categorical(self) -> list[str]:
        """Binary and text columns, in position order."""
        return [r.name for r in self._ordered() if r.role in ("binary", "text")]

    @property
    def survey(self) -> list[str]:
        """Every column the spec names (kept and dropped), in position order."""
        return [r.name for r in self._ordered()]

    def rule(self, name: str) -> ColumnRule:
        for r in self.rules:
            if r.name == name:
                return r
        raise KeyError(name)

    def role_of(self, name: str) -> str:
        return self.rule(name).role

    def bounds(self, name: str) -> tuple[float | None, float | None]:
        r = self.rule(name)
        return r.min_value, r.max_value

    def clean_type(self, name: str) -> T.DataType:
        role = self.role_of(name)
        if role == "numeric":
            return T.DoubleType()
        if role == "binary":
            return T.LongType()
        return T.StringType()

    def clean_schema(self, with_key: bool = True) -> T.StructType:
        """Schema of the typed and of the clean table."""
        fields = [T.StructField(self.key_column, T.LongType())] if with_key else []
        fields += [T.StructField(c, self.clean_type(c)) for c in self.kept]
        return T.StructType(fields)

    # -- construction --------------------------------------------------
    @classmethod
    def from_tables(
        cls,
        column_spec: DataFrame,
        null_tokens: DataFrame | None = None,
        binary_codes: DataFrame | None = None,
    ) -> "CleaningSpec":
        """Build a spec from the rule tables.

        The rule tables are tiny and fixed in size (one row per column, per
        token and per code), so they are collected to the driver.
        """
        parts = [
            column_spec.select(
                F.lit("rule").alias("kind"),
                F.col("column_name").alias("a"),
                F.col("role").alias("b"),
                F.col("min_value").cast("double").alias("lo"),
                F.col("max_value").cast("double").alias("hi"),
                F.col("fill").alias("c"),
                F.col("position").cast("long").alias("n"),
            )
        ]
        if null_tokens is not None:
            parts.append(
                null_tokens.select(
                    F.lit("token").alias("kind"), F.col("token").alias("a"), F.col("stage").alias("b"),
                    *[F.lit(None).cast(t).alias(x) for x, t in (("lo", "double"), ("hi", "double"), ("c", "string"), ("n", "long"))],
                )
            )
        if binary_codes is not None:
            parts.append(
                binary_codes.select(
                    F.lit("code").alias("kind"), F.col("token").alias("a"), F.lit(None).cast("string").alias("b"),
                    *[F.lit(None).cast(t).alias(x) for x, t in (("lo", "double"), ("hi", "double"), ("c", "string"))],
                    F.col("code").cast("long").alias("n"),
                )
            )
        union = parts[0]
        for p in parts[1:]:
            union = union.unionByName(p)
        # One small job reads all three rule tables.
        rows = union.collect()
        rules = tuple(
            ColumnRule(
                name=r["a"], role=r["b"], min_value=r["lo"], max_value=r["hi"], fill=r["c"],
                position=int(r["n"]) if r["n"] is not None else 0,
            )
            for r in rows
            if r["kind"] == "rule"
        )
        kwargs = {}
        if null_tokens is not None:
            toks = [r for r in rows if r["kind"] == "token"]
            kwargs["scan_tokens"] = tuple(sorted({t["a"] for t in toks if t["b"] == "scan"}))
            kwargs["sentinels"] = tuple(sorted({t["a"] for t in toks if t["b"] == "sentinel"}))
        if binary_codes is not None:
            kwargs["binary_codes"] = tuple(sorted((r["a"], int(r["n"])) for r in rows if r["kind"] == "code"))
        return cls(rules=rules, **kwargs)

    # -- validation ----------------------------------------------------
    def problems(self, columns: list[str] | None = None) -> list[tuple[str | None, str]]:
        """List (column_name, problem) pairs that make the rules unusable.

        ``columns`` are the columns of the raw table; when given, rule columns
        missing from it are reported.
        """
        out: list[tuple[str | None, str]] = []
        seen: dict[str, int] = {}
        for r in self.rules:
            seen[r.name] = seen.get(r.name, 0) + 1
        for name, n in seen.items():
            if n > 1:
                out.append((name, "duplicate_column"))
        present = set(columns) if columns is not None else None
        for r in self.rules:
            if present is not None and r.name not in present:
                out.append((r.name, "missing_column"))
            if r.role not in ROLES:
                out.append((r.name, "bad_role"))
            if r.role == "numeric":
                if r.min_value is None or r.max_value is None:
                    out.append((r.name, "missing_range"))
                elif r.min_value > r.max_value:
                    out.append((r.name, "empty_range"))
            elif r.min_value is not None or r.max_value is not None:
                out.append((r.name, "range_on_non_numeric"))
        if any(r.role == "binary" for r in self.rules) and not self.binary_codes:
            out.append((None, "no_codes"))
        return sorted(set(out), key=lambda p: (p[0] or "", p[1]))

    def check(self, columns: list[str]) -> "CleaningSpec":
        """Raise :class:`SpecError` if the rules do not fit a table with ``columns``."""
        probs = self.problems(columns)
        if probs:
            raise SpecError(probs)
        return self


class SpecError(ValueError):
    """The cleaning rules do not fit the table; raised before any job runs."""

    def __init__(self, problems):
        self.problems = list(problems)
        super().__init__("; ".join(f"{c}: {p}" for c, p in self.problems))


def _num(name, lo, hi, pos):
    return ColumnRule(name, "numeric", float(lo), float(hi), "median", pos)


# The rules of the obesity-survey cleaning recipe: valid closed ranges of the
# numeric answers, the yes/no answers, the free-text categories, and the one
# column that carries no information and is dropped.
SURVEY_PRESET = CleaningSpec(
    rules=(
        ColumnRule("Gender", "text", fill="mode", position=1),
        _num("Age", 5, 120, 2),
        _num("Height", 1.3, 2.2, 3),
        _num("Weight", 30, 200, 4),
        ColumnRule("family_history_with_overweight", "binary", fill="mode", position=5),
        ColumnRule("FAVC", "binary", fill="mode", position=6),
        _num("FCVC", 1, 3, 7),
        _num("NCP", 1, 3, 8),
        ColumnRule("CAEC", "text", fill="mode", position=9),
        ColumnRule("SMOKE", "binary", fill="mode", position=10),
        _num("CH2O", 1, 3, 11),
        ColumnRule("SCC", "binary", fill="mode", position=12),
        _num("FAF", 0, 5, 13),
        _num("TUE", 0, 3, 14),
        ColumnRule("CALC", "text", fill="mode", position=15),
        ColumnRule("MTRANS", "text", fill="mode", position=16),
        ColumnRule("NObeyesdad", "text", fill="mode", position=17),
        ColumnRule("mixed_type_col", "drop", position=18),
    )
)
