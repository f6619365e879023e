"""Column functions for cleaning names and titles."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# LaTeX markup stripped from titles: single-argument commands and inline formulas.
LATEX_COMMAND = r"\\[a-zA-Z]+\{([^}]*)\}"
LATEX_FORMULA = r"\$[^$]*\$"


def normalize_name(text: Column) -> Column:
    """Trim and lowercase a name so that its variants share a grouping key."""
    return F.lower(F.trim(text))


def strip_latex(text: Column) -> Column:
    """Replace each LaTeX command with its argument, remove inline formulas and trim the result."""
    without_commands = F.regexp_replace(text, LATEX_COMMAND, "$1")
    return F.trim(F.regexp_replace(without_commands, LATEX_FORMULA, ""))


def empty_to_null(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def map_by_name(
    name: Column, mapping: Mapping[str, object], default: object = None
) -> Column:
    """Map ``name`` to its literal or column in ``mapping``, falling back to ``default``."""
    case_expr = F.when(F.lit(False), default)
    for key, value in mapping.items():
        case_expr = case_expr.when(name == key, value)
    return case_expr.otherwise(default)
