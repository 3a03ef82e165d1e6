"""Survey jobs that help people review answers, rules and published tables.

Each takes a session and a folder of tables, like the cleaning jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.association import contingency_strengths, variance_shares
from ..operators.impute import apply_group_fills, fit_fills, fit_group_fills
from ..operators.quantiles import quantile_table, value_counts
from ..operators.spelling import spelling_fixes
from ..operators.transforms import unpivot_values
from ..session import cut_lineage, run_dir, write_and_read
from ..sources.published import changed_rows, publish, read_published
from ..sources.tables import SurveyInput, load_survey, read_table
from . import pipeline
from .analytics import LEVEL, _clean_form
from .cleaning import APPLY_CUTOFF

#: Respondents alike in these are expected to answer alike.
SIMILAR_BY = ["Gender", "family_history_with_overweight"]
#: The smallest share of the records that a level must hold to count as one and not as a misspelling.
LEVEL_SHARE = 0.01


def category_spelling_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt categories that cleaning lets through, with the right spelling, stored as a table of corrections."""
    inp = load_survey(spark, folder)
    names = inp.spec.text
    values = unpivot_values(pipeline.typed_records(inp).select(*names), [], names, "string")
    counts = value_counts(values, ["column_name"]).select("column_name", "value", F.col("cnt").alias("cells"))
    return write_and_read(spelling_fixes(cut_lineage(counts)), f"{run_dir(spark, 'category_spelling_fixes')}/fixes")


def republish_clean_survey(spark: SparkSession, folder: str, place: str | None = None, cutoff: str = APPLY_CUTOFF) -> DataFrame:
    """Publish the clean survey of the records received before ``cutoff``, then that of all records, to one place.

    Returns the records that the second version adds, removes or changes.  Both
    stay readable with ``read_published``, and ``versions`` lists their rows,
    bytes and content digests.
    """
    inp = load_survey(spark, folder)
    place = place or f"{run_dir(spark, 'republish_clean_survey')}/clean_survey"
    early = SurveyInput(inp.raw.where(F.col("received_at") < F.lit(cutoff).cast("timestamp")), inp.spec)
    first, second = (publish(pipeline.clean(part, typed=cut_lineage(pipeline.typed_records(part)), lines=False).clean, place) for part in (early, inp))
    return changed_rows(read_published(spark, place, first), read_published(spark, place, second), inp.spec.key_column)


def grouped_fill_accuracy(spark: SparkSession, folder: str, by: list[str] | None = None) -> DataFrame:
    """Per kept column: the mean error of filling its gaps with one value for all, and with the value of similar respondents.

    The error of a number is its distance from the true answer; other answers count 0 if right, else 1.
    """
    inp, by = load_survey(spark, folder), by or SIMILAR_BY
    spec = inp.spec
    typed = cut_lineage(pipeline.typed_survey(inp))
    fills = fit_fills(typed, spec)
    truth = read_table(spark, folder, "survey_original")
    truth = truth.select(spec.key_column, *[_clean_form(F.col(c), spec.role_of(c), spec).alias(f"true_{c}") for c in spec.kept])
    gaps = F.struct(*[F.col(c).isNull().alias(c) for c in spec.kept]).alias("gaps")
    joined = typed.select("*", gaps).join(truth, spec.key_column)
    filled = apply_group_fills(joined, spec, cut_lineage(fit_group_fills(typed, spec, by)), by, fills)
    rows = []
    for c in spec.kept:
        gap, right = F.col(f"gaps.{c}"), F.col(f"true_{c}")

        def error(value, numeric=spec.role_of(c) == "numeric", right=right):
            return F.abs(value - right) if numeric else (value != right).cast("double")

        plain = F.lit(fills[c]).cast(spec.clean_type(c))
        means = [F.avg(F.when(gap, error(value))).alias(name) for value, name in ((plain, "plain_error"), (F.col(c), "grouped_error"))]
        rows.append(F.struct(F.lit(c).alias("column_name"), F.count_if(gap).alias("filled"), *means))
    return filled.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def level_association_strength(spark: SparkSession, folder: str, label: str = LEVEL) -> DataFrame:
    """How strongly each answer of the clean survey goes with the obesity level, from 0 to 1."""
    inp = load_survey(spark, folder)
    spec = inp.spec
    clean = cut_lineage(pipeline.clean(inp, typed=cut_lineage(pipeline.typed_records(inp))).clean)
    categories = [c for c in spec.categorical if c != label]
    found = variance_shares(clean, spec.numeric, label).unionByName(contingency_strengths(clean, spec, categories, label))
    names = [(c, "eta_squared" if c in spec.numeric else "cramers_v") for c in spec.kept if c != label]
    return spark.createDataFrame(names, "column_name string, measure string").join(found, "column_name", "left")


def suspect_level_labels(spark: SparkSession, folder: str, share: float = LEVEL_SHARE) -> DataFrame:
    """Records whose body mass index lies beyond the median of another obesity level than the one they carry.

    Levels that fewer than ``share`` of the records hold are left out, so at most ``1 / share`` medians reach the driver.
    """
    inp = load_survey(spark, folder)
    typed = pipeline.typed_survey(inp).select(inp.spec.key_column, "Height", "Weight", LEVEL).dropna()
    records = cut_lineage(typed.select(inp.spec.key_column, LEVEL, (F.col("Weight") / (F.col("Height") * F.col("Height"))).alias("bmi")))
    medians = quantile_table(records.select(LEVEL, F.col("bmi").alias("value")), [LEVEL], {"centre": 0.5})
    least = share * records.count()
    centres = {r[LEVEL]: r["centre"] for r in medians.where(F.col("n") >= least).collect()}
    if not centres:
        return records.select(inp.spec.key_column, LEVEL, "bmi", F.lit("").alias("suggested_level")).limit(0)
    listed = F.array(*[F.struct(F.lit(level).alias("level"), F.lit(centre).alias("centre")) for level, centre in centres.items()])
    own = F.filter(listed, lambda c: c["level"] == F.col(LEVEL))[0]["centre"]
    bmi = F.col("bmi")
    between = F.exists(listed, lambda c: (c["centre"] > F.least(bmi, own)) & (c["centre"] < F.greatest(bmi, own)))
    nearest = F.array_min(F.transform(listed, lambda c: F.struct(F.abs(bmi - c["centre"]).alias("distance"), c["level"].alias("level"))))["level"]
    known = records.where(F.col(LEVEL).isin(list(centres)))
    return known.where(between).select(inp.spec.key_column, LEVEL, "bmi", nearest.alias("suggested_level"))
