"""Validation: discrimination, score bands, and population stability.

Every metric is computed from a histogram: loan rows are aggregated (with
map-side partial aggregation) to ``(segment, score) -> (n, bads)`` or
``(group, bin) -> n`` first, and the ordered windows and joins run on those
few-thousand-row tables, never on loan rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagecard.functions.stats import PSI_EPS, psi_flag
from vintagecard.operators.features import TARGET
from vintagecard.operators.labels import ROLES

BAND_PROBS = [i / 10 for i in range(1, 10)]


# -- discrimination ---------------------------------------------------------------
def _curve_metrics(hist: DataFrame, keys: list[str], score: str) -> DataFrame:
    """AUC (ties count half) and KS per key from a ``(keys, score, n, bads)`` histogram."""
    order = Window.partitionBy(*keys).orderBy(score).rowsBetween(Window.unboundedPreceding, 0)
    h = hist.withColumn("goods", F.col("n") - F.col("bads"))
    h = h.withColumn("cum_bads", F.sum("bads").over(order)).withColumn("cum_goods", F.sum("goods").over(order))
    totals = h.groupBy(*keys).agg(F.sum("bads").alias("B"), F.sum("goods").alias("G"))
    h = h.join(totals, keys)
    below = F.col("cum_bads") - F.col("bads")
    return h.groupBy(*keys).agg(
        F.try_divide(F.sum(F.col("goods") * (below + F.col("bads") / 2.0)), F.first("B") * F.first("G")).alias("auc"),
        F.max(F.abs(F.try_divide(F.col("cum_bads"), F.col("B")) - F.try_divide(F.col("cum_goods"), F.col("G")))).alias("ks"),
        F.first("B").alias("B"),
        F.first("G").alias("G"),
    )


def _segments(df: DataFrame) -> DataFrame:
    """Each labelled row once per level: by sample role and by origination year."""
    seg = F.explode(F.array(
        F.struct(F.lit("sample_role").alias("level"), F.col("sample_role").alias("segment")),
        F.struct(F.lit("orig_year").alias("level"), F.col("orig_year").cast("string").alias("segment")),
    ))
    return df.where(F.col(TARGET).isNotNull()).select("*", seg.alias("_s")).select("*", "_s.level", "_s.segment").drop("_s")


def discrimination_metrics(scores: DataFrame, benchmark: str = "credit_score") -> DataFrame:
    """Per sample role and per year: n, bads, bad rate, mean PD, AUC, Gini, KS.

    A segment with only goods or only bads gives no row.  The benchmark Gini
    uses ``benchmark`` in place of the score on rows where it is present.
    """
    seg = _segments(scores.select("sample_role", "orig_year", TARGET, "score", "pd", benchmark))
    keys = ["level", "segment"]
    hist = seg.groupBy(*keys, "score").agg(
        F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("bads"), F.sum("pd").alias("sum_pd")
    )
    curve = _curve_metrics(hist.select(*keys, "score", "n", "bads"), keys, "score")
    sums = hist.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum("bads").alias("bads"), F.sum("sum_pd").alias("sum_pd")
    )
    bench_hist = (
        seg.where(F.col(benchmark).isNotNull())
        .groupBy(*keys, F.col(benchmark).alias("score"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("bads"))
    )
    bench = _curve_metrics(bench_hist, keys, "score").select(
        *keys,
        F.when((F.col("B") > 0) & (F.col("G") > 0), 2 * F.col("auc") - 1).alias("gini_credit_score_only"),
    )
    out = sums.join(curve.drop("B", "G"), keys).where((F.col("bads") > 0) & (F.col("bads") < F.col("n")))
    out = out.join(bench, keys, "left")
    return out.select(
        "level", "segment", "n", F.col("bads").cast("bigint").alias("bads"),
        (F.col("bads") / F.col("n")).alias("bad_rate"),
        (F.col("sum_pd") / F.col("n")).alias("mean_pd"),
        "auc", (2 * F.col("auc") - 1).alias("gini"), "ks", "gini_credit_score_only",
    )


def challenger_comparison(scores: DataFrame) -> DataFrame:
    """Per sample role, the Gini of the score and of both bureau scores on the loans that have all three."""
    rivals = ["score", "credit_score", "vantage_score4"]
    loans = scores.select("sample_role", TARGET, *[F.col(c).cast("bigint").alias(c) for c in rivals]).dropna(subset=[TARGET, *rivals])
    hist = (
        loans.unpivot(["sample_role", TARGET], rivals, "rival", "value").groupBy("sample_role", "rival", "value")
        .agg(F.count("*").alias("n"), F.sum(TARGET).alias("bads"))
    )
    curves = _curve_metrics(hist, ["sample_role", "rival"], "value").where((F.col("B") > 0) & (F.col("G") > 0))
    gini = lambda rival: F.max(F.when(F.col("rival") == rival, 2 * F.col("auc") - 1))
    return curves.groupBy("sample_role").agg(
        F.max(F.col("B") + F.col("G")).cast("bigint").alias("loans"), F.max("B").cast("bigint").alias("bads"),
        gini("score").alias("gini_scorecard"), gini("credit_score").alias("gini_credit_score"),
        gini("vantage_score4").alias("gini_vantage_score"),
    )


# -- score bands ------------------------------------------------------------------
def band_cuts(scores: DataFrame, role: str = "train", probs: list[float] | None = None) -> list[float]:
    """Distinct exact quantiles of the ``role`` scores (nine numbers by default).

    One aggregate; only the cut points reach the driver, and they enter the
    band expression as literals.
    """
    probs = probs or BAND_PROBS
    row = scores.where(F.col("sample_role") == role).agg(
        F.percentile(F.col("score").cast("double"), probs).alias("cuts")
    ).first()
    cuts = row["cuts"] or []
    return sorted(set(float(c) for c in cuts if c is not None))


def band_labels(cuts: list[float]) -> list[tuple[str, str]]:
    """(band, score range) of each band: ``B01`` ``min-571`` ... ``695-max``."""
    edges = [-math.inf, *cuts, math.inf]
    out = []
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        lo_s = "min" if math.isinf(lo) else str(math.floor(lo) + 1)
        hi_s = "max" if math.isinf(hi) else str(math.floor(hi))
        out.append((f"B{i + 1:02d}", f"{lo_s}-{hi_s}"))
    return out


def band_columns(score: Column, cuts: list[float]) -> tuple[Column, Column]:
    """(band, score_range) of a score given ascending right-closed cuts."""
    labels = band_labels(cuts)
    band = rng = None
    for cut, (b, r) in zip(cuts, labels):
        cond = score <= F.lit(cut)
        band = F.when(cond, F.lit(b)) if band is None else band.when(cond, F.lit(b))
        rng = F.when(cond, F.lit(r)) if rng is None else rng.when(cond, F.lit(r))
    last_b, last_r = labels[-1]
    if band is None:
        return F.lit(last_b), F.lit(last_r)
    return band.otherwise(F.lit(last_b)), rng.otherwise(F.lit(last_r))


def assign_score_bands(scores: DataFrame, role: str = "train") -> DataFrame:
    """Every scored row with its train-decile band and the band's score range."""
    cuts = band_cuts(scores, role)
    band, rng = band_columns(F.col("score"), cuts)
    return scores.select("loan_id", "sample_role", "orig_year", "score", band.alias("band"), rng.alias("score_range"))


def with_bands(scores: DataFrame, role: str = "train") -> DataFrame:
    """All score columns plus band and score range."""
    cuts = band_cuts(scores, role)
    band, rng = band_columns(F.col("score"), cuts)
    return scores.select("*", band.alias("band"), rng.alias("score_range"))


def score_bands(banded: DataFrame) -> DataFrame:
    """Per role x band: loans, bads, labelled, mean PD, score span, bad rate, share."""
    agg = banded.groupBy("sample_role", "band").agg(
        F.count(F.lit(1)).alias("loans"),
        F.coalesce(F.sum(TARGET), F.lit(0)).cast("bigint").alias("bads"),
        F.count(TARGET).alias("labeled"),
        F.avg("pd").alias("mean_pd"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.first("score_range").alias("score_range"),
    )
    role_totals = agg.groupBy("sample_role").agg(F.sum("loans").alias("_role_loans"))
    return agg.join(role_totals, "sample_role").select(
        "sample_role", "band", "loans", "bads", "labeled", "mean_pd", "min_score", "max_score",
        F.try_divide(F.col("bads").cast("double"), F.col("labeled")).alias("bad_rate"),
        (F.col("loans") / F.col("_role_loans")).alias("pct_of_role"),
        "score_range",
    )


def band_bad_rate_matrix(bands: DataFrame, roles: list[str] | None = None) -> DataFrame:
    """Band x role pivot of bad rates (roles given explicitly: no extra pass)."""
    roles = roles or ROLES
    return bands.groupBy("band").pivot("sample_role", roles).agg(F.first("bad_rate"))


# -- stability --------------------------------------------------------------------
def psi_from_counts(
    actual: DataFrame,
    expected: DataFrame,
    group_cols: list[str],
    keys: list[str] | None = None,
    bin_col: str = "bin",
    eps: float = PSI_EPS,
) -> DataFrame:
    """PSI per group from bin counts, over bins seen on either side.

    ``actual``: (keys, groups, bin, n); ``expected``: (keys, bin, n).  Shares
    are floored at ``eps`` and not renormalised.  A baseline bin absent from a
    group contributes ``(eps - e)·ln(eps/e)``; that sum is taken once per key
    over the baseline and corrected for the bins the group does have, so no
    group x bin grid (and no cross join) is ever built.  The baseline is a
    handful of bins per key and is joined by broadcast.
    """
    keys = keys or []
    ek = keys or ["_k"]
    exp = expected if keys else expected.withColumn("_k", F.lit(0))
    act = actual if keys else actual.withColumn("_k", F.lit(0))
    e_tot = exp.groupBy(*ek).agg(F.sum("n").alias("_N"))
    e = exp.join(e_tot, ek).select(*ek, bin_col, F.greatest(F.col("n") / F.col("_N"), F.lit(eps)).alias("_e"))
    missing_all = e.groupBy(*ek).agg(
        F.sum((F.lit(eps) - F.col("_e")) * F.log(F.lit(eps) / F.col("_e"))).alias("_T")
    )
    in_group = F.sum("n").over(Window.partitionBy(*ek, *group_cols))  # over counts: a row per bin
    a = act.select(*ek, *group_cols, bin_col, F.greatest(F.col("n") / in_group, F.lit(eps)).alias("_a"))
    j = a.join(F.broadcast(e), ek + [bin_col], "left")
    e_or_eps = F.coalesce(F.col("_e"), F.lit(eps))
    term = (F.col("_a") - e_or_eps) * F.log(F.col("_a") / e_or_eps) - F.when(
        F.col("_e").isNotNull(), (F.lit(eps) - F.col("_e")) * F.log(F.lit(eps) / F.col("_e"))
    ).otherwise(F.lit(0.0))
    per_group = j.groupBy(*ek, *group_cols).agg(F.sum(term).alias("_S"))
    # Every term is >= 0; the clamp only removes rounding residue of the
    # "all baseline bins minus the present ones" correction.
    total = F.col("_S") + F.coalesce(F.col("_T"), F.lit(0.0))
    out = per_group.join(F.broadcast(missing_all), ek, "left").select(
        *ek, *group_cols, F.greatest(total, F.lit(0.0)).alias("psi")
    )
    return out if keys else out.drop("_k")


def psi_by_vintage(banded: DataFrame, role: str = "train") -> DataFrame:
    """Score-band PSI of every origination year against the training sample."""
    actual = banded.groupBy("orig_year", F.col("band").alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    expected = banded.where(F.col("sample_role") == role).groupBy(F.col("band").alias("bin")).agg(
        F.count(F.lit(1)).alias("n")
    )
    psi = psi_from_counts(actual, expected, ["orig_year"])
    info = banded.groupBy("orig_year").agg(
        F.count(F.lit(1)).alias("loans"),
        F.array_join(F.sort_array(F.collect_set("sample_role")), ",").alias("roles"),
    )
    psi = psi.withColumnRenamed("orig_year", "_year")
    return info.join(psi, F.col("orig_year").eqNullSafe(F.col("_year"))).select(
        "orig_year", "loans", "roles", "psi", psi_flag(F.col("psi")).alias("status")
    )


def csi_by_vintage(scores: DataFrame, features: list[str], role: str = "train") -> DataFrame:
    """Bin-mix stability of each feature per origination year against training."""
    long = scores.select("orig_year", "sample_role", *[f"bin_{f}" for f in features]).unpivot(
        ["orig_year", "sample_role"], [f"bin_{f}" for f in features], "feature", "bin"
    ).withColumn("feature", F.substring(F.col("feature"), 5, 1000))
    actual = long.groupBy("feature", "orig_year", "bin").agg(F.count(F.lit(1)).alias("n"))
    expected = long.where(F.col("sample_role") == role).groupBy("feature", "bin").agg(
        F.count(F.lit(1)).alias("n")
    )
    csi = psi_from_counts(actual, expected, ["orig_year"], keys=["feature"])
    return csi.select("feature", "orig_year", F.col("psi").alias("csi"), psi_flag(F.col("psi")).alias("status"))


def top_shifts(csi: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest CSI values; ties broken by feature, then year."""
    return csi.orderBy(F.desc("csi"), "feature", "orig_year").limit(k)


def validation_summary(scores: DataFrame, metrics: DataFrame, psi: DataFrame, features: list[str]) -> DataFrame:
    """One row summarising validation: years, features, role metrics, PSI."""
    span = scores.agg(F.min("orig_year").alias("first_year"), F.max("orig_year").alias("last_year"))
    roles = metrics.where(F.col("level") == "sample_role")
    entries = F.filter(
        F.array(*[
            F.struct(F.lit(m).alias("key"), F.round(F.col(m), 4).alias("value"))
            for m in ["auc", "gini", "ks", "bad_rate"]
        ]),
        lambda e: e["value"].isNotNull(),
    )
    role_map = roles.select(F.struct(F.col("segment").alias("key"), F.map_from_entries(entries).alias("value")).alias("e")).agg(
        F.map_from_entries(F.collect_list("e")).alias("role_metrics")
    )
    worst = psi.agg(
        F.round(F.max("psi"), 4).alias("max_psi"),
        F.min_by("orig_year", F.struct(-F.col("psi"), F.col("orig_year"))).alias("max_psi_year"),
        F.sort_array(F.collect_list(F.when(F.col("psi") >= 0.25, F.col("orig_year")))).alias("shifted_years"),
    )
    return span.select(
        "first_year", "last_year",
        F.array(*[F.lit(f) for f in features]).alias("features"),
        role_map.scalar().alias("role_metrics"),
        worst.select("max_psi").scalar().alias("max_psi"),
        worst.select("max_psi_year").scalar().alias("max_psi_year"),
        worst.select("shifted_years").scalar().alias("shifted_years"),
    )


# -- reference SQL (DuckDB) for the scorecard given as a bin specification -----------
def banded_ctes() -> str:
    """CTEs ``sp`` (scored portfolio) and ``bd`` (scored rows with band and range)."""
    from vintagecard.operators.scorecard import SCORE_PORTFOLIO_SQL

    probs = ", ".join(repr(p) for p in BAND_PROBS)
    return f"""
sp AS ({SCORE_PORTFOLIO_SQL}),
q AS (SELECT list_sort(list_distinct(quantile_cont(score::DOUBLE, [{probs}]))) AS cuts
      FROM sp WHERE sample_role = 'train'),
e AS (SELECT sp.*, len(list_filter(q.cuts, lambda c: c < sp.score)) + 1 AS i, q.cuts FROM sp, q),
bd AS (SELECT e.*, 'B' || lpad(i::VARCHAR, 2, '0') AS band,
         (CASE WHEN i = 1 THEN 'min' ELSE (floor(cuts[i - 1]) + 1)::BIGINT::VARCHAR END) || '-' ||
         (CASE WHEN i = len(cuts) + 1 THEN 'max' ELSE floor(cuts[i])::BIGINT::VARCHAR END) AS score_range
       FROM e)"""


def _band_sqls() -> dict[str, str]:
    banded = banded_ctes()
    assign = f"WITH {banded} SELECT loan_id, sample_role, orig_year, score, band, score_range FROM bd"
    bands = f"""
WITH {banded},
g AS (SELECT sample_role, band, count(*) AS loans, coalesce(sum(target_bad_24m), 0)::BIGINT AS bads,
        count(target_bad_24m) AS labeled, avg(pd) AS mean_pd, min(score) AS min_score, max(score) AS max_score,
        first(score_range) AS score_range FROM bd GROUP BY ALL)
SELECT sample_role, band, loans, bads, labeled, mean_pd, min_score, max_score,
  CASE WHEN labeled > 0 THEN bads / labeled END AS bad_rate,
  loans / sum(loans) OVER (PARTITION BY sample_role) AS pct_of_role, score_range
FROM g
"""
    psi = f"""
WITH {banded},
ex AS (SELECT band, count(*) / sum(count(*)) OVER () AS e FROM bd WHERE sample_role = 'train' GROUP BY band),
ac AS (SELECT orig_year, band, count(*) / sum(count(*)) OVER (PARTITION BY orig_year) AS a FROM bd GROUP BY orig_year, band),
yrs AS (SELECT orig_year, count(*) AS loans, string_agg(DISTINCT sample_role, ',' ORDER BY sample_role) AS roles
        FROM bd GROUP BY orig_year),
grid AS (SELECT y.orig_year, b.band FROM yrs y, (SELECT band FROM ex UNION SELECT band FROM ac) b),
terms AS (SELECT g.orig_year, greatest(coalesce(ac.a, 0), {PSI_EPS!r}) AS a, greatest(coalesce(ex.e, 0), {PSI_EPS!r}) AS e
          FROM grid g LEFT JOIN ac ON g.orig_year = ac.orig_year AND g.band = ac.band LEFT JOIN ex ON g.band = ex.band
          WHERE ac.a IS NOT NULL OR ex.e IS NOT NULL),
p AS (SELECT orig_year, sum((a - e) * ln(a / e)) AS psi FROM terms GROUP BY orig_year)
SELECT y.orig_year, y.loans, y.roles, p.psi,
  CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'monitor' ELSE 'significant shift' END AS status
FROM yrs y JOIN p USING (orig_year)
"""
    return {"assign": assign, "bands": bands, "psi": psi}


ASSIGN_SCORE_BANDS_SQL = _band_sqls()["assign"]
SCORE_BANDS_SQL = _band_sqls()["bands"]
PSI_BY_VINTAGE_SQL = _band_sqls()["psi"]


def _discrimination_sql() -> str:
    from vintagecard.operators.scorecard import SCORE_PORTFOLIO_SQL

    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}),
seg AS (
  SELECT 'sample_role' AS level, sample_role AS segment, target_bad_24m AS y, score, pd, credit_score
  FROM sp WHERE target_bad_24m IS NOT NULL
  UNION ALL
  SELECT 'orig_year', orig_year::VARCHAR, target_bad_24m, score, pd, credit_score
  FROM sp WHERE target_bad_24m IS NOT NULL),
tot AS (SELECT level, segment, count(*) AS n, sum(y) AS bads, avg(pd) AS mean_pd FROM seg GROUP BY ALL),
pairs AS (
  SELECT b.level, b.segment,
    avg(CASE WHEN b.score < g.score THEN 1.0 WHEN b.score = g.score THEN 0.5 ELSE 0.0 END) AS auc
  FROM seg b JOIN seg g ON b.level = g.level AND b.segment = g.segment AND b.y = 1 AND g.y = 0
  GROUP BY ALL),
cs_pairs AS (
  SELECT b.level, b.segment,
    2 * avg(CASE WHEN b.credit_score < g.credit_score THEN 1.0 WHEN b.credit_score = g.credit_score THEN 0.5
                 ELSE 0.0 END) - 1 AS gini_credit_score_only
  FROM seg b JOIN seg g ON b.level = g.level AND b.segment = g.segment AND b.y = 1 AND g.y = 0
  WHERE b.credit_score IS NOT NULL AND g.credit_score IS NOT NULL
  GROUP BY ALL),
pts AS (SELECT DISTINCT level, segment, score FROM seg),
cdf AS (
  SELECT p.level, p.segment, p.score,
    (SELECT count(*) FROM seg s WHERE s.level = p.level AND s.segment = p.segment AND s.y = 1 AND s.score <= p.score)
      / t.bads AS cb,
    (SELECT count(*) FROM seg s WHERE s.level = p.level AND s.segment = p.segment AND s.y = 0 AND s.score <= p.score)
      / (t.n - t.bads) AS cg
  FROM pts p JOIN tot t USING (level, segment) WHERE t.bads > 0 AND t.bads < t.n),
ks AS (SELECT level, segment, max(abs(cb - cg)) AS ks FROM cdf GROUP BY ALL)
SELECT t.level, t.segment, t.n, t.bads::BIGINT AS bads, t.bads / t.n AS bad_rate, t.mean_pd,
  p.auc, 2 * p.auc - 1 AS gini, k.ks, c.gini_credit_score_only
FROM tot t JOIN pairs p USING (level, segment) JOIN ks k USING (level, segment)
LEFT JOIN cs_pairs c USING (level, segment)
WHERE t.bads > 0 AND t.bads < t.n
"""


DISCRIMINATION_METRICS_SQL = _discrimination_sql()


def _csi_sql() -> str:
    from vintagecard.operators.scorecard import GIVEN_FEATURES, SCORE_PORTFOLIO_SQL

    names = ", ".join(f"'{n}'" for n, _ in GIVEN_FEATURES)
    bins = ", ".join(f"bin_{n}" for n, _ in GIVEN_FEATURES)
    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}),
l AS (SELECT orig_year, sample_role, unnest([{names}]) AS feature, unnest([{bins}]) AS bin FROM sp),
ex AS (SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e
       FROM l WHERE sample_role = 'train' GROUP BY feature, bin),
ac AS (SELECT feature, orig_year, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature, orig_year) AS a
       FROM l GROUP BY feature, orig_year, bin),
fy AS (SELECT DISTINCT feature, orig_year FROM l),
grid AS (SELECT fy.feature, fy.orig_year, b.bin FROM fy
         JOIN (SELECT feature, bin FROM ex UNION SELECT feature, bin FROM ac) b USING (feature)),
terms AS (
  SELECT g.feature, g.orig_year, greatest(coalesce(ac.a, 0), {PSI_EPS!r}) AS a,
    greatest(coalesce(ex.e, 0), {PSI_EPS!r}) AS e
  FROM grid g
  LEFT JOIN ac ON g.feature = ac.feature AND g.orig_year = ac.orig_year AND g.bin = ac.bin
  LEFT JOIN ex ON g.feature = ex.feature AND g.bin = ex.bin
  WHERE ac.a IS NOT NULL OR ex.e IS NOT NULL),
c AS (SELECT feature, orig_year, sum((a - e) * ln(a / e)) AS csi FROM terms GROUP BY ALL)
SELECT feature, orig_year, csi,
  CASE WHEN csi < 0.10 THEN 'stable' WHEN csi < 0.25 THEN 'monitor' ELSE 'significant shift' END AS status
FROM c
"""


CSI_BY_VINTAGE_SQL = _csi_sql()

TOP_CSI_SHIFTS_SQL = f"""
WITH c AS ({CSI_BY_VINTAGE_SQL})
SELECT * FROM c ORDER BY csi DESC, feature, orig_year LIMIT 10
"""

BAND_BAD_RATE_MATRIX_SQL = f"""
WITH b AS ({SCORE_BANDS_SQL})
SELECT band,
  {", ".join(f"first(bad_rate) FILTER (WHERE sample_role = '{r}') AS {r}" for r in ROLES)}
FROM b GROUP BY band
"""

MONITOR_NEW_VINTAGES_SQL = f"""
WITH {banded_ctes()},
ex AS (SELECT band, count(*) / sum(count(*)) OVER () AS e FROM bd WHERE sample_role = 'train' GROUP BY band),
mon AS (SELECT * FROM bd WHERE sample_role = 'monitor'),
ac AS (SELECT orig_year, orig_quarter, band,
         count(*) / sum(count(*)) OVER (PARTITION BY orig_year, orig_quarter) AS a
       FROM mon GROUP BY orig_year, orig_quarter, band),
qa AS (SELECT orig_year, orig_quarter, count(*) AS loans, avg(score) AS avg_score, avg(pd) AS mean_pd
      FROM mon GROUP BY orig_year, orig_quarter),
grid AS (SELECT qa.orig_year, qa.orig_quarter, b.band FROM qa, (SELECT band FROM ex UNION SELECT band FROM ac) b),
terms AS (
  SELECT g.orig_year, g.orig_quarter, greatest(coalesce(ac.a, 0), {PSI_EPS!r}) AS a,
    greatest(coalesce(ex.e, 0), {PSI_EPS!r}) AS e
  FROM grid g
  LEFT JOIN ac ON g.orig_year IS NOT DISTINCT FROM ac.orig_year AND g.orig_quarter IS NOT DISTINCT FROM ac.orig_quarter
    AND g.band = ac.band
  LEFT JOIN ex ON g.band = ex.band
  WHERE ac.a IS NOT NULL OR ex.e IS NOT NULL),
p AS (SELECT orig_year, orig_quarter, sum((a - e) * ln(a / e)) AS psi FROM terms GROUP BY ALL)
SELECT qa.orig_year, qa.orig_quarter, qa.loans, qa.avg_score, qa.mean_pd, p.psi,
  CASE WHEN p.psi < 0.10 THEN 'stable' WHEN p.psi < 0.25 THEN 'monitor' ELSE 'significant shift' END AS status
FROM qa LEFT JOIN p ON qa.orig_year IS NOT DISTINCT FROM p.orig_year
  AND qa.orig_quarter IS NOT DISTINCT FROM p.orig_quarter
"""
