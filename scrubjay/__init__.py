"""scrubjay: spec-driven cleaning and profiling of messy text tables on Spark."""

from .plans.pipeline import clean_table
from .spec import SURVEY_PRESET, CleaningSpec, ColumnRule, SpecError

__all__ = ["SURVEY_PRESET", "CleaningSpec", "ColumnRule", "SpecError", "clean_table"]
