"""Grade recoding of the two registers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ..config import DEFAULT_CONFIG, FlowConfig


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cycle_to_grade(cycle_code: Column | str, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """Grade of a primary cycle code; other codes pass through, NULL stays NULL."""
    c = _col(cycle_code)
    by_grade: dict[int, list[int]] = {}
    for code, grade in config.cycle_code_grades.items():
        by_grade.setdefault(grade, []).append(code)
    expr = None
    for grade, codes in sorted(by_grade.items()):
        cond = c.isin(*sorted(codes))
        expr = F.when(cond, F.lit(grade)) if expr is None else expr.when(cond, F.lit(grade))
    return expr.otherwise(c).cast("int")


def is_panel_cycle_code(cycle_code: Column | str, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """True for the cycle codes that map to a primary grade (NULL is false)."""
    return F.coalesce(_col(cycle_code).isin(*sorted(config.cycle_code_grades)), F.lit(False))


def is_secondary_grade(niveau: Column | str, config: FlowConfig = DEFAULT_CONFIG) -> Column:
    """True for secondary grades inside ``config.secondary_grades`` (NULL is false)."""
    lo, hi = config.secondary_grades
    return F.coalesce(_col(niveau).between(lo, hi), F.lit(False))
