"""Weight of evidence, information value, stability and correlation screens.

All of them start from one binned projection of the training rows; features
are unpivoted so that a single ``groupBy(feature, bin)`` serves every
feature, and the number of scans does not grow with the feature count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagecard.functions.stats import iv_strength
from vintagecard.operators.features import TARGET
from vintagecard.operators.scorecard import Scorecard
from vintagecard.operators.validation import psi_from_counts

SMOOTH = 0.5
MIN_BIN_N = 500
IV_MIN = 0.02
CSI_MAX = 1.0
CORR_MAX = 0.70
P_MAX = 0.05


def binned_long(rows: DataFrame, card: Scorecard, extra: list[str] | None = None) -> DataFrame:
    """(extra..., target, feature, bin) for every row and scorecard feature."""
    extra = extra or []
    binned = rows.select(*extra, TARGET, *[f.label(F.col(f.name)).alias(f.name) for f in card.features])
    return binned.unpivot([*extra, TARGET], card.names, "feature", "bin")


def woe_from_counts(counts: DataFrame, min_bin_n: int = MIN_BIN_N, smooth: float = SMOOTH) -> DataFrame:
    """WoE and IV per (feature, bin) from (feature, bin, n, bads) counts.

    Totals per feature are a second aggregate of the (small) count table.
    """
    c = counts.withColumn("goods", F.col("n") - F.col("bads"))
    tot = c.groupBy("feature").agg(
        F.sum("goods").alias("_G"), F.sum("bads").alias("_B"), F.sum("n").alias("_N"), F.count(F.lit(1)).alias("_K")
    )
    j = c.join(tot, "feature")
    pg = (F.col("goods") + smooth) / (F.col("_G") + smooth * F.col("_K"))
    pb = (F.col("bads") + smooth) / (F.col("_B") + smooth * F.col("_K"))
    woe = F.when(F.col("n") >= min_bin_n, F.log(pg / pb)).otherwise(F.lit(0.0))
    return j.select(
        "feature", "bin", "n", F.col("bads").cast("bigint").alias("bads"), F.col("goods").cast("bigint").alias("goods"),
        (F.col("n") / F.col("_N")).alias("pct_pop"),
        (F.col("bads") / F.col("n")).alias("bad_rate"),
        woe.alias("woe"),
        ((pg - pb) * woe).alias("iv"),
    )


def woe_table(train: DataFrame, card: Scorecard, min_bin_n: int = MIN_BIN_N) -> DataFrame:
    """WoE and IV of each observed bin of the scorecard's features on ``train``."""
    long = binned_long(train.where(F.col(TARGET).isNotNull()), card)
    counts = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"), F.sum(TARGET).alias("bads"))
    return woe_from_counts(counts, min_bin_n)


def information_value(woe: DataFrame, kinds: DataFrame) -> DataFrame:
    """Per feature: type, observed bins, IV (4 dp half-even) and strength."""
    agg = woe.groupBy("feature").agg(F.count(F.lit(1)).alias("n_bins"), F.sum("iv").alias("_iv"))
    return agg.join(kinds, "feature", "left").select(
        "feature", "type", "n_bins", F.bround("_iv", 4).alias("iv"), iv_strength(F.col("_iv")).alias("strength")
    )


def yearly_csi(train: DataFrame, card: Scorecard) -> DataFrame:
    """CSI of each feature per training year against the whole training sample."""
    long = binned_long(train, card, ["orig_year"])
    actual = long.groupBy("feature", "orig_year", "bin").agg(F.count(F.lit(1)).alias("n"))
    expected = long.groupBy("feature", "bin").agg(F.count(F.lit(1)).alias("n"))
    return psi_from_counts(actual, expected, ["orig_year"], keys=["feature"])


def stability_screen(train: DataFrame, card: Scorecard, csi_max: float = CSI_MAX) -> DataFrame:
    """Median yearly CSI per feature (3 dp half-even) and whether it is stable."""
    med = yearly_csi(train, card).groupBy("feature").agg(F.median("psi").alias("_m"))
    return med.select(
        "feature", F.bround("_m", 3).alias("median_yearly_csi"), (F.bround("_m", 3) <= csi_max).alias("stable")
    )


def woe_frame(train: DataFrame, card: Scorecard, woe: DataFrame | None = None) -> DataFrame:
    """Training rows with every feature replaced by the WoE of its bin.

    With ``woe`` given (a fitted WoE table) the values come from it, else from
    the scorecard's own WoE.  Unknown bins and thin bins give 0.
    """
    if woe is None:
        return card.woe_columns(train)
    lookup = {(r["feature"], r["bin"]): r["woe"] for r in woe.select("feature", "bin", "woe").collect()}
    cols = []
    for f in card.features:
        label = f.label(F.col(f.name))
        expr = None
        for (feat, b), w in lookup.items():
            if feat != f.name:
                continue
            expr = F.when(label == b, F.lit(float(w))) if expr is None else expr.when(label == b, F.lit(float(w)))
        cols.append((F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))).alias(f.name))
    return train.select(*[c for c in train.columns if c not in card.names], *cols)


def woe_correlation(woe_rows: DataFrame, features: list[str]) -> DataFrame:
    """|Pearson| of every ordered pair of WoE columns (NULL if one is constant).

    One aggregate computes all pairwise correlations over the rows.
    """
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i + 1:]]
    if not pairs:
        return woe_rows.sparkSession.createDataFrame([], "feature_a string, feature_b string, abs_corr double")
    agg = woe_rows.agg(*[
        F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b)).alias(f"{i}")
        for i, (a, b) in enumerate(pairs)
    ])
    entries = []
    for i, (a, b) in enumerate(pairs):
        v = F.col(f"{i}")
        val = F.abs(v)
        entries.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), val.alias("abs_corr")))
        entries.append(F.struct(F.lit(b).alias("feature_a"), F.lit(a).alias("feature_b"), val.alias("abs_corr")))
    return agg.select(F.inline(F.array(*entries)))


def correlation_prune(iv: DataFrame, corr: DataFrame, order: list[str], corr_max: float = CORR_MAX) -> DataFrame:
    """Greedy pruning in descending IV order (ties by ``order``).

    The walk runs on the driver over the k x k correlation table (k features).
    """
    ivs = {r["feature"]: r["iv"] for r in iv.select("feature", "iv").collect()}
    pos = {f: i for i, f in enumerate(order)}
    ranked = sorted(ivs, key=lambda f: (-(ivs[f] if ivs[f] is not None else float("-inf")), pos.get(f, len(pos)), f))
    cmat = {(r["feature_a"], r["feature_b"]): r["abs_corr"] for r in corr.collect()}
    kept, rows = [], []
    for f in ranked:
        clash = next((s for s in kept if (cmat.get((f, s)) or 0.0) > corr_max), None)
        if clash is None:
            kept.append(f)
        rows.append((f, clash is None, clash))
    return iv.sparkSession.createDataFrame(rows, "feature string, kept boolean, clash string")


def kinds_of(spec: DataFrame) -> DataFrame:
    """(feature, type) of the model features of a bin specification."""
    return spec.where(F.col("kind").isin("numeric", "categorical")).groupBy("feature").agg(
        F.first("kind").alias("type")
    )


# -- reference SQL (DuckDB) for the scorecard given as a bin specification -----------
def _woe_sql() -> str:
    from vintagecard.operators.scorecard import GIVEN_FEATURES, SCORE_PORTFOLIO_SQL

    names = ", ".join(f"'{n}'" for n, _ in GIVEN_FEATURES)
    bins = ", ".join(f"bin_{n}" for n, _ in GIVEN_FEATURES)
    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}),
l AS (SELECT target_bad_24m AS y, unnest([{names}]) AS feature, unnest([{bins}]) AS bin
      FROM sp WHERE sample_role = 'train' AND target_bad_24m IS NOT NULL),
c AS (SELECT feature, bin, count(*) AS n, sum(y) AS bads FROM l GROUP BY ALL),
t AS (SELECT feature, sum(n - bads) AS g_tot, sum(bads) AS b_tot, sum(n) AS n_tot, count(*) AS k
      FROM c GROUP BY feature),
w AS (SELECT c.*, t.n_tot,
        ((c.n - c.bads) + {SMOOTH}) / (t.g_tot + {SMOOTH} * t.k) AS pg,
        (c.bads + {SMOOTH}) / (t.b_tot + {SMOOTH} * t.k) AS pb
      FROM c JOIN t USING (feature))
SELECT feature, bin, n, bads::BIGINT AS bads, (n - bads)::BIGINT AS goods, n / n_tot AS pct_pop, bads / n AS bad_rate,
  CASE WHEN n >= {MIN_BIN_N} THEN ln(pg / pb) ELSE 0.0 END AS woe,
  (pg - pb) * CASE WHEN n >= {MIN_BIN_N} THEN ln(pg / pb) ELSE 0.0 END AS iv
FROM w
"""


WOE_TABLE_SQL = _woe_sql()

INFORMATION_VALUE_SQL = f"""
WITH w AS ({WOE_TABLE_SQL}),
kinds AS (SELECT feature, first(kind) AS type FROM score_spec WHERE kind IN ('numeric', 'categorical') GROUP BY feature),
f AS (SELECT feature, count(*) AS n_bins, sum(iv) AS iv FROM w GROUP BY feature)
SELECT f.feature, kinds.type, f.n_bins, round_even(f.iv, 4) AS iv,
  CASE WHEN f.iv < 0.02 THEN 'unpredictive' WHEN f.iv < 0.1 THEN 'weak' WHEN f.iv < 0.3 THEN 'medium'
       WHEN f.iv < 0.5 THEN 'strong' ELSE 'very strong' END AS strength
FROM f LEFT JOIN kinds USING (feature)
"""


def _stability_sql() -> str:
    from vintagecard.operators.scorecard import GIVEN_FEATURES, SCORE_PORTFOLIO_SQL

    names = ", ".join(f"'{n}'" for n, _ in GIVEN_FEATURES)
    bins = ", ".join(f"bin_{n}" for n, _ in GIVEN_FEATURES)
    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}),
l AS (SELECT orig_year, unnest([{names}]) AS feature, unnest([{bins}]) AS bin FROM sp WHERE sample_role = 'train'),
ex AS (SELECT feature, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature) AS e FROM l GROUP BY feature, bin),
ac AS (SELECT feature, orig_year, bin, count(*) / sum(count(*)) OVER (PARTITION BY feature, orig_year) AS a
       FROM l GROUP BY feature, orig_year, bin),
fy AS (SELECT DISTINCT feature, orig_year FROM l),
grid AS (SELECT fy.feature, fy.orig_year, b.bin FROM fy
         JOIN (SELECT feature, bin FROM ex UNION SELECT feature, bin FROM ac) b USING (feature)),
terms AS (
  SELECT g.feature, g.orig_year, greatest(coalesce(ac.a, 0), 0.0001) AS a, greatest(coalesce(ex.e, 0), 0.0001) AS e
  FROM grid g
  LEFT JOIN ac ON g.feature = ac.feature AND g.orig_year = ac.orig_year AND g.bin = ac.bin
  LEFT JOIN ex ON g.feature = ex.feature AND g.bin = ex.bin),
y AS (SELECT feature, orig_year, sum((a - e) * ln(a / e)) AS csi FROM terms GROUP BY ALL)
SELECT feature, round_even(quantile_cont(csi, 0.5), 3) AS median_yearly_csi,
  round_even(quantile_cont(csi, 0.5), 3) <= {CSI_MAX} AS stable
FROM y GROUP BY feature
"""


FEATURE_STABILITY_SCREEN_SQL = _stability_sql()


def _woe_correlation_sql() -> str:
    from vintagecard.operators.scorecard import GIVEN_FEATURES, SCORE_PORTFOLIO_SQL

    names = [n for n, _ in GIVEN_FEATURES]
    woe_cols = ",\n  ".join(
        f"coalesce((SELECT first(w.woe) FROM w WHERE w.feature = '{n}' AND w.bin = sp.bin_{n}), 0.0) AS {n}"
        for n in names
    )
    pairs = [(a, b) for a in names for b in names if a != b]
    union = "\nUNION ALL\n".join(
        f"SELECT '{a}' AS feature_a, '{b}' AS feature_b, CASE WHEN stddev_pop({a}) > 0 AND stddev_pop({b}) > 0 "
        f"THEN abs(corr({a}, {b})) END AS abs_corr FROM x"
        for a, b in pairs
    )
    return f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL}), w AS ({WOE_TABLE_SQL}),
x AS (SELECT {woe_cols} FROM sp WHERE sample_role = 'train' AND target_bad_24m IS NOT NULL)
{union}
"""


WOE_CORRELATION_SQL = _woe_correlation_sql()
