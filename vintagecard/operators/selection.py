"""Which candidate features a scorecard keeps, and why the others leave.

Reasons are codes with their figure beside them, so that reports can be
filtered and compared: ``low_iv``, ``unstable``, ``correlated``,
``not_identifiable``, ``separates`` and ``no_clear_effect``.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.operators import logit

#: One-sided limit of the z statistic: a good WoE lowers the bad rate clearly.
Z_MAX = -1.96


@dataclass(frozen=True)
class Exit:
    """Why a feature left: a reason code, its figure, and the feature or step behind it."""

    reason: str
    figure: float | None = None
    rival: str | None = None
    step: int | None = None


def screen(measures: DataFrame, iv_min: float, csi_max: float) -> DataFrame:
    """Add ``reason`` and ``figure`` to (feature, iv, median_yearly_csi); NULL for those that pass."""
    unstable = F.col("median_yearly_csi") > csi_max
    weak = F.coalesce(F.col("iv"), F.lit(0.0)) < iv_min
    return measures.withColumns({
        "reason": F.when(unstable, "unstable").when(weak, "low_iv"),
        "figure": F.when(unstable, F.col("median_yearly_csi")).when(weak, F.col("iv")),
    })


def eliminate(patterns: DataFrame, names: list[str]) -> tuple[logit.LogitFit | None, dict[str, Exit]]:
    """Refit without the least convincing term until every effect is clear.

    WoE rises with the share of good outcomes, so a sound coefficient is well
    below zero.  One figure, the z statistic, covers a wrong sign and a lack of
    significance; the term with the highest leaves first.  Constant or collinear
    terms leave before any other, and so does a term that separates the classes,
    such as a level without a single bad loan.  The fit is None if no term is left.
    """
    left, exits, start = list(names), {}, None
    for step in range(1, len(names) + 2):
        if not left:
            return None, exits
        grouped = patterns.groupBy(*left).agg(F.sum("n").alias("n"), F.sum("bads").alias("bads"))
        try:
            fit = logit.fit_grouped_logit(grouped, left, start=start, drop_aliased=True)
        except logit.SeparationError as error:
            exits[error.term] = Exit("separates", step=step)
            left, start = [name for name in left if name != error.term], None
            continue
        gone = {name: Exit("not_identifiable", step=step) for name in fit.aliased}
        if not gone:
            z = dict(zip(fit.terms, fit.z))
            weakest = max(left, key=z.__getitem__)
            if z[weakest] <= Z_MAX:
                return fit, exits
            gone = {weakest: Exit("no_clear_effect", float(z[weakest]), step=step)}
        exits |= gone
        left = [name for name in left if name not in gone]
        start = {t: c for t, c in zip(fit.terms, fit.coef) if t not in gone and not math.isnan(c)}
    raise AssertionError("every step removes a term")
