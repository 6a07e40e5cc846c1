"""Statistical column expressions and small label rules shared by reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PSI_EPS = 1e-4
LOGIT_CLIP = 1e-6


def logit(p: Column, clip: float = LOGIT_CLIP) -> Column:
    """Log-odds after clipping ``p`` to ``[clip, 1 - clip]`` (NULL stays NULL)."""
    q = F.least(F.greatest(p, F.lit(clip)), F.lit(1.0 - clip))
    return F.when(p.isNotNull(), F.log(q / (1.0 - q)))


def sigmoid(x: Column) -> Column:
    """Logistic function 1 / (1 + e^-x)."""
    return 1.0 / (1.0 + F.exp(-x))


def psi_flag(v: Column) -> Column:
    """Stability status of a PSI or CSI value."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(v < 0.10, F.lit("stable"))
        .when(v < 0.25, F.lit("monitor"))
        .otherwise(F.lit("significant shift"))
    )


def traffic_light(z: Column) -> Column:
    """Calibration light of a z statistic; undefined is ``n/a``."""
    return (
        F.when(z.isNull() | F.isnan(z), F.lit("n/a"))
        .when(F.abs(z) < 1.96, F.lit("green"))
        .when(F.abs(z) < 2.58, F.lit("amber"))
        .otherwise(F.lit("red"))
    )


def iv_strength(iv: Column) -> Column:
    """Conventional strength label of an information value."""
    return (
        F.when(iv < 0.02, F.lit("unpredictive"))
        .when(iv < 0.1, F.lit("weak"))
        .when(iv < 0.3, F.lit("medium"))
        .when(iv < 0.5, F.lit("strong"))
        .otherwise(F.lit("very strong"))
    )


def capitalize_first(s: Column) -> Column:
    """Upper-case only the first character (``initcap`` would touch every word)."""
    return F.concat(F.upper(F.substring(s, 1, 1)), F.substring(s, 2, 1 << 20))
