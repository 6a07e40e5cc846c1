"""The scorecard model: bins, WoE, points, scoring and the model document.

A scorecard is model-sized (tens of bins), so it lives on the driver as a
small immutable object and is applied to loans as literal column
expressions: scoring is one shuffle-free projection with no Python on the
row path.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vintagecard.operators.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET

MISSING = "MISSING"
OTHER = "OTHER"
UNSEEN = "__UNSEEN__"
NEUTRAL = "__NEUTRAL__"

# Points scaling: 600 points at 50:1 good:bad odds, 20 points to double the odds.
BASE_SCORE = 600
BASE_ODDS = 50
PDO = 20

_DECLARED_ORDER = NUMERIC_FEATURES + CATEGORICAL_FEATURES


def scaling(base_score: float = BASE_SCORE, base_odds: float = BASE_ODDS, pdo: float = PDO):
    """(factor, offset) of the points scale."""
    factor = pdo / math.log(2)
    offset = base_score - factor * math.log(base_odds)
    return factor, offset


@dataclass(frozen=True)
class FeatureBins:
    """Fitted bins of one feature.

    ``bins`` are the labels in bin order, ``woe`` is aligned with them.
    Numeric: ``edges`` are the right-closed upper edges of the non-missing
    bins (the last is +inf).  Categorical: ``levels`` maps a level to its bin.
    """

    name: str
    kind: str
    bins: tuple[str, ...]
    woe: tuple[float, ...]
    edges: tuple[float, ...] = ()
    levels: dict[str, str] = field(default_factory=dict)
    coef: float = 0.0

    def label(self, x: Column) -> Column:
        """Bin label of a value: right-closed numeric bins, or a level lookup."""
        if self.kind == "numeric":
            v = x.cast("double")
            numeric_bins = [b for b in self.bins if b != MISSING]
            expr = F.when(v.isNull(), F.lit(MISSING))
            for edge, lab in zip(self.edges, numeric_bins):
                expr = expr.when(v <= F.lit(float(edge)), F.lit(lab))
            return expr.otherwise(F.lit(MISSING))
        level = F.coalesce(x.cast("string"), F.lit(MISSING))
        fallback = OTHER if OTHER in self.bins else UNSEEN
        expr = None
        for lvl, lab in self.levels.items():
            expr = (F.when(level == F.lit(lvl), F.lit(lab)) if expr is None
                    else expr.when(level == F.lit(lvl), F.lit(lab)))
        return F.lit(fallback) if expr is None else expr.otherwise(F.lit(fallback))

    def woe_of(self, label: Column) -> Column:
        """WoE of a bin label; a label without a bin gets 0."""
        expr = None
        for lab, w in zip(self.bins, self.woe):
            expr = (F.when(label == F.lit(lab), F.lit(float(w))) if expr is None
                    else expr.when(label == F.lit(lab), F.lit(float(w))))
        return F.lit(0.0) if expr is None else expr.otherwise(F.lit(0.0))


@dataclass(frozen=True)
class Scorecard:
    """Features with bins and coefficients, the intercept and calibration."""

    features: tuple[FeatureBins, ...]
    intercept: float
    calib_a: float | None = None
    calib_b: float | None = None
    base_score: int = BASE_SCORE
    base_odds: int = BASE_ODDS
    pdo: int = PDO

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.features]

    @property
    def factor(self) -> float:
        return scaling(self.base_score, self.base_odds, self.pdo)[0]

    @property
    def offset(self) -> float:
        return scaling(self.base_score, self.base_odds, self.pdo)[1]

    def feature(self, name: str) -> FeatureBins:
        return next(f for f in self.features if f.name == name)

    def points(self, f: FeatureBins, woe: float) -> int:
        """Rounded (half-even) points of one bin."""
        k = len(self.features)
        raw = self.offset / k - self.factor * (f.coef * woe + self.intercept / k)
        return int(round(raw))

    def neutral_points(self, f: FeatureBins) -> int:
        return self.points(f, 0.0)

    def with_calibration(self, a: float, b: float) -> "Scorecard":
        return replace(self, calib_a=float(a), calib_b=float(b))

    # -- DataFrame side ---------------------------------------------------------
    def woe_columns(self, df: DataFrame) -> DataFrame:
        """Replace every feature by the WoE of its bin (unknown bins give 0)."""
        return df.select(
            *[c for c in df.columns if c not in self.names],
            *[f.woe_of(f.label(F.col(f.name))).alias(f.name) for f in self.features],
        )

    def points_of(self, f: FeatureBins, label: Column) -> Column:
        neutral = self.neutral_points(f)
        expr = None
        for lab, w in zip(f.bins, f.woe):
            pts = F.lit(self.points(f, w)).cast("bigint")
            expr = F.when(label == F.lit(lab), pts) if expr is None else expr.when(label == F.lit(lab), pts)
        fallback = F.lit(neutral).cast("bigint")
        return fallback if expr is None else expr.otherwise(fallback)

    def pd_of(self, score: Column) -> Column:
        """Through-the-cycle PD of an integer score (unrounded)."""
        return 1.0 / (1.0 + F.exp((score - F.lit(self.offset)) / F.lit(self.factor)))

    def score(self, base: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Score every row: bin and points per feature, total score and PD.

        ``base`` must already be prepared (channel mapped).  A pure projection:
        no shuffle, no Python, the partitioning of ``base`` is kept.
        """
        keep = keep if keep is not None else [
            "loan_id", "orig_year", "orig_quarter", "sample_role", TARGET,
        ]
        binned = base.select(
            *keep, "credit_score", "vantage_score4", "property_state",
            *[f.label(F.col(f.name)).alias(f"bin_{f.name}") for f in self.features],
        )
        pts = [self.points_of(f, F.col(f"bin_{f.name}")).alias(f"pts_{f.name}") for f in self.features]
        scored = binned.select("*", *pts)
        total = sum((F.col(f"pts_{f.name}") for f in self.features[1:]), F.col(f"pts_{self.features[0].name}"))
        scored = scored.withColumn("score", total.cast("bigint"))
        scored = scored.withColumn("pd", F.bround(self.pd_of(F.col("score")), 6))
        per_feature = []
        for f in self.features:
            per_feature += [f"pts_{f.name}", f"bin_{f.name}"]
        return scored.select(
            *keep, "score", "pd", "credit_score", "vantage_score4", "property_state", *per_feature
        )

    def score_expressions(self) -> dict[str, Column]:
        """Bin, points, score and PD of a prepared row as column expressions."""
        out: dict[str, Column] = {}
        total = None
        for f in self.features:
            label = f.label(F.col(f.name))
            pts = self.points_of(f, label)
            out[f"bin_{f.name}"] = label
            out[f"pts_{f.name}"] = pts
            total = pts if total is None else total + pts
        out["score"] = total.cast("bigint")
        out["pd"] = F.bround(self.pd_of(total.cast("bigint")), 6)
        return out

    def disagreements(self, other: "Scorecard", base: DataFrame) -> int:
        """Rows of ``base`` that ``other`` bins, points or scores differently.

        Both models are evaluated in the same projection over the same rows and
        the mismatches are counted: exact, and no shuffle is needed.
        """
        mine, theirs = self.score_expressions(), other.score_expressions()
        if set(mine) != set(theirs):
            return base.count()
        same = None
        for name, col in mine.items():
            eq = col.eqNullSafe(theirs[name])
            same = eq if same is None else same & eq
        return base.where(~same).count()

    # -- model document ---------------------------------------------------------
    def document_rows(self) -> list[dict]:
        """One record per feature: bins, WoE, points and the shared scalars."""
        rows = []
        for f in self.features:
            rows.append({
                "feature": f.name,
                "kind": f.kind,
                "edges": [float(e) for e in f.edges] if f.kind == "numeric" else [],
                "levels": dict(f.levels) if f.kind == "categorical" else None,
                "bins": list(f.bins),
                "woe": [float(w) for w in f.woe],
                "points": [self.points(f, w) for w in f.woe],
                "neutral_points": self.neutral_points(f),
                "coef": float(f.coef),
                "base_score": self.base_score,
                "base_odds": self.base_odds,
                "pdo": self.pdo,
                "factor": self.factor,
                "offset": self.offset,
                "intercept": float(self.intercept),
                "calib_a": self.calib_a,
                "calib_b": self.calib_b,
            })
        return rows

    def to_json(self) -> str:
        """Self-contained model document (infinity written as ``null``)."""
        doc = {
            "base_score": self.base_score, "base_odds": self.base_odds, "pdo": self.pdo,
            "factor": self.factor, "offset": self.offset, "intercept": self.intercept,
            "calibration": {"a": self.calib_a, "b": self.calib_b},
            "features": [],
        }
        for f in self.features:
            doc["features"].append({
                "name": f.name, "kind": f.kind,
                "edges": [None if math.isinf(e) else e for e in f.edges],
                "levels": f.levels, "bins": list(f.bins), "woe": list(f.woe), "coef": f.coef,
                "points": [self.points(f, w) for w in f.woe], "neutral_points": self.neutral_points(f),
            })
        return json.dumps(doc, indent=2)

    @classmethod
    def from_json(cls, text: str) -> "Scorecard":
        doc = json.loads(text)
        feats = tuple(
            FeatureBins(
                name=f["name"], kind=f["kind"], bins=tuple(f["bins"]), woe=tuple(f["woe"]),
                edges=tuple(math.inf if e is None else float(e) for e in f["edges"]),
                levels=dict(f["levels"] or {}), coef=float(f["coef"]),
            )
            for f in doc["features"]
        )
        cal = doc.get("calibration") or {}
        return cls(features=feats, intercept=float(doc["intercept"]), calib_a=cal.get("a"),
                   calib_b=cal.get("b"), base_score=doc["base_score"], base_odds=doc["base_odds"],
                   pdo=doc["pdo"])


DOCUMENT_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("edges", T.ArrayType(T.DoubleType())),
    T.StructField("levels", T.MapType(T.StringType(), T.StringType())),
    T.StructField("bins", T.ArrayType(T.StringType())),
    T.StructField("woe", T.ArrayType(T.DoubleType())),
    T.StructField("points", T.ArrayType(T.LongType())),
    T.StructField("neutral_points", T.LongType()),
    T.StructField("coef", T.DoubleType()),
    T.StructField("base_score", T.LongType()),
    T.StructField("base_odds", T.LongType()),
    T.StructField("pdo", T.LongType()),
    T.StructField("factor", T.DoubleType()),
    T.StructField("offset", T.DoubleType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("calib_a", T.DoubleType()),
    T.StructField("calib_b", T.DoubleType()),
])


def _feature_rank(name: str, first_seen: int) -> tuple[int, int]:
    if name in _DECLARED_ORDER:
        return (_DECLARED_ORDER.index(name), first_seen)
    return (len(_DECLARED_ORDER), first_seen)


SPEC_COLUMNS = ["feature", "kind", "bin_no", "bin_label", "upper_edge", "level", "woe", "coef"]


def spec_rows(spec: DataFrame) -> list[dict]:
    """Collect a bin specification table, in row order.

    The table describes one model (one row per bin, a few dozen rows) and does
    not grow with the loans, so it is read with a plain scan.  Re-sent copies
    of a ``(feature, bin_no)`` row collapse to the first one; a value missing
    on the first copy is taken from a later copy.
    """
    merged: dict[tuple, dict] = {}
    for r in spec.select(*SPEC_COLUMNS).collect():
        key = (r["feature"], r["bin_no"])
        row = r.asDict()
        if key not in merged:
            merged[key] = row
            continue
        for c, v in row.items():
            if merged[key][c] is None and v is not None:
                merged[key][c] = v
    return list(merged.values())


def scorecard_from_spec(spec: DataFrame) -> Scorecard:
    """Build a scorecard from a bin specification table.

    Features keep the order in which the table first names them.  A bin without
    a WoE counts as neutral (WoE 0).
    """
    rows = spec_rows(spec)
    by_feature: dict[str, list] = {}
    intercept = 0.0
    calib: dict[str, float | None] = {"calib_a": None, "calib_b": None}
    for r in rows:
        if r["kind"] == "intercept":
            intercept = float(r["coef"])
            continue
        if r["kind"] == "calibration":
            calib[r["feature"]] = float(r["coef"])
            continue
        by_feature.setdefault(r["feature"], []).append(r)
    feats = []
    for name in by_feature:
        bins = sorted(by_feature[name], key=lambda r: r["bin_no"])
        kind = bins[0]["kind"]
        labels = tuple(r["bin_label"] for r in bins)
        woe = tuple(0.0 if r["woe"] is None or math.isnan(r["woe"]) else float(r["woe"]) for r in bins)
        coef = float(next(r["coef"] for r in bins if r["coef"] is not None))
        if kind == "numeric":
            edges = tuple(
                float(r["upper_edge"]) for r in bins
                if r["bin_label"] != MISSING and r["upper_edge"] is not None
            )
            feats.append(FeatureBins(name, kind, labels, woe, edges=edges, coef=coef))
        else:
            levels = {r["level"]: r["bin_label"] for r in bins if r["level"] is not None}
            feats.append(FeatureBins(name, kind, labels, woe, levels=levels, coef=coef))
    return Scorecard(tuple(feats), intercept, calib["calib_a"], calib["calib_b"])


def scale_points(spec: DataFrame) -> DataFrame:
    """Integer points per bin (and one neutral row per feature) from a spec.

    Computed by Spark over the spec rows: half-even rounding via ``bround``.
    """
    deduped = spec.dropDuplicates(["feature", "bin_no"])
    model = deduped.where(F.col("kind").isin("numeric", "categorical"))
    k = model.select("feature").distinct().count()
    factor, offset = scaling()
    b0 = deduped.where(F.col("kind") == "intercept").select(F.first("coef")).scalar()

    def pts(woe: Column) -> Column:
        return F.bround(F.lit(offset / k) - F.lit(factor) * (F.col("coef") * woe + b0 / F.lit(k)), 0).cast("bigint")

    woe = F.coalesce(F.col("woe"), F.lit(0.0))
    bins = model.select(
        "feature", F.col("bin_label").alias("bin"), "level", woe.alias("woe"), "coef", pts(woe).alias("points")
    )
    neutral = model.groupBy("feature").agg(F.first("coef", ignorenulls=True).alias("coef")).select(
        "feature", F.lit(NEUTRAL).alias("bin"), F.lit(None).cast("string").alias("level"),
        F.lit(0.0).alias("woe"), "coef", pts(F.lit(0.0)).alias("points"),
    )
    return bins.unionByName(neutral)


def score_portfolio(base: DataFrame, card: Scorecard) -> DataFrame:
    """Score every modelling row: bins, points per feature, score and PD.

    The columns of the features come in the order of the candidate list.
    """
    from vintagecard.operators.features import prepare

    in_order = sorted(card.features, key=lambda f: _feature_rank(f.name, 0))
    return replace(card, features=tuple(in_order)).score(prepare(base))


def score_summary(scores: DataFrame) -> DataFrame:
    """Lowest, highest and median score (median truncated to an integer)."""
    return scores.agg(
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.median("score").cast("bigint").alias("median_score"),
    )


def model_document(spark: SparkSession, card: Scorecard) -> DataFrame:
    """The model document as a DataFrame, one row per feature."""
    return spark.createDataFrame(card.document_rows(), DOCUMENT_SCHEMA)


def save_model(card: Scorecard, spark: SparkSession, path: str) -> None:
    """Write the model document as JSON (one line per feature), replacing ``path``."""
    model_document(spark, card).coalesce(1).write.mode("overwrite").json(path)


def load_model(spark: SparkSession, path: str) -> Scorecard:
    """Read a model document written by :func:`save_model`."""
    rows = spark.read.schema(DOCUMENT_SCHEMA).json(path).collect()
    needed = ("feature", "kind", "bins", "woe", "coef", "intercept", "base_score", "base_odds", "pdo")
    if not rows or any(r[c] is None for r in rows for c in needed):
        raise ValueError(f"the model document at {path} is empty or incomplete")
    order = {r["feature"]: i for i, r in enumerate(card_order(rows))}
    feats = []
    for r in sorted(rows, key=lambda r: order[r["feature"]]):
        feats.append(FeatureBins(
            name=r["feature"], kind=r["kind"], bins=tuple(r["bins"]), woe=tuple(r["woe"]),
            edges=tuple(r["edges"] or ()), levels=dict(r["levels"] or {}), coef=r["coef"],
        ))
    r0 = rows[0]
    return Scorecard(tuple(feats), r0["intercept"], r0["calib_a"], r0["calib_b"],
                     int(r0["base_score"]), int(r0["base_odds"]), int(r0["pdo"]))


def card_order(rows: list) -> list:
    """Rows of a model document in declared feature order."""
    return sorted(rows, key=lambda r: _feature_rank(r["feature"], 0))


# -- reference SQL (DuckDB) for the scorecard given as a bin specification -----------
# Features of the given specification table, in scoring column order.
GIVEN_FEATURES = (
    ("credit_score", "numeric"),
    ("orig_ltv", "numeric"),
    ("orig_dti", "numeric"),
    ("num_borrowers", "numeric"),
    ("occupancy_status", "categorical"),
    ("loan_purpose", "categorical"),
    ("channel", "categorical"),
    ("first_time_homebuyer_flag", "categorical"),
)


def _spec_ctes() -> str:
    factor, offset = scaling()
    return f"""
spec AS (SELECT DISTINCT feature, kind, bin_no, bin_label, upper_edge, level, woe, coef FROM score_spec),
k AS (SELECT count(DISTINCT feature) AS k FROM spec WHERE kind IN ('numeric', 'categorical')),
b0 AS (SELECT first(coef) AS b0 FROM spec WHERE kind = 'intercept'),
pts AS (
  SELECT s.feature, s.bin_label AS bin, s.level, coalesce(s.woe, 0.0) AS woe, s.coef,
    round_even({offset!r} / k.k - {factor!r} * (s.coef * coalesce(s.woe, 0.0) + b0.b0 / k.k), 0)::BIGINT AS points
  FROM spec s, k, b0 WHERE s.kind IN ('numeric', 'categorical')
  UNION ALL
  SELECT f.feature, '{NEUTRAL}', NULL, 0.0, f.coef, round_even({offset!r} / k.k - {factor!r} * (b0.b0 / k.k), 0)::BIGINT
  FROM (SELECT feature, first(coef) AS coef FROM spec WHERE kind IN ('numeric', 'categorical') GROUP BY feature) f, k, b0
)"""


SCALE_POINTS_SQL = f"WITH {_spec_ctes()} SELECT feature, bin, level, woe, coef, points FROM pts"


def _bin_sql(name: str, kind: str, src: str) -> str:
    if kind == "numeric":
        return (
            f"CASE WHEN {src}.{name} IS NULL THEN 'MISSING' ELSE coalesce((SELECT arg_min(s.bin_label, s.bin_no) "
            f"FROM spec s WHERE s.feature = '{name}' AND s.upper_edge IS NOT NULL "
            f"AND {src}.{name}::DOUBLE <= s.upper_edge), 'MISSING') END"
        )
    return (
        f"coalesce((SELECT first(s.bin_label) FROM spec s WHERE s.feature = '{name}' "
        f"AND s.level = coalesce({src}.{name}::VARCHAR, 'MISSING')), "
        f"CASE WHEN EXISTS (SELECT 1 FROM spec s WHERE s.feature = '{name}' AND s.bin_label = 'OTHER') "
        f"THEN 'OTHER' ELSE '{UNSEEN}' END)"
    )


def _score_portfolio_sql() -> str:
    from vintagecard.operators.features import MODEL_BASE_SQL

    factor, offset = scaling()
    bins = ",\n    ".join(f"{_bin_sql(n, k, 'p')} AS bin_{n}" for n, k in GIVEN_FEATURES)
    pts = ",\n    ".join(
        f"coalesce((SELECT first(points) FROM pts WHERE pts.feature = '{n}' AND pts.bin = b.bin_{n} "
        f"AND pts.bin <> '{NEUTRAL}'), (SELECT first(points) FROM pts WHERE pts.feature = '{n}' "
        f"AND pts.bin = '{NEUTRAL}')) AS pts_{n}"
        for n, _ in GIVEN_FEATURES
    )
    total = " + ".join(f"pts_{n}" for n, _ in GIVEN_FEATURES)
    cols = ", ".join(f"pts_{n}, bin_{n}" for n, _ in GIVEN_FEATURES)
    return f"""
WITH {_spec_ctes()},
mb AS ({MODEL_BASE_SQL}),
p AS (SELECT * REPLACE (CASE WHEN channel = 'R' THEN 'RETAIL' WHEN channel IS NOT NULL THEN 'THIRD_PARTY' END AS channel)
      FROM mb),
b AS (SELECT p.*, {bins} FROM p),
s AS (SELECT b.*, {pts} FROM b),
t AS (SELECT s.*, ({total})::BIGINT AS score FROM s)
SELECT loan_id, orig_year, orig_quarter, sample_role, target_bad_24m, score,
  round_even(1.0 / (1.0 + exp((score - {offset!r}) / {factor!r})), 6) AS pd,
  credit_score, vantage_score4, property_state, {cols}
FROM t
"""


SCORE_PORTFOLIO_SQL = _score_portfolio_sql()

SCORE_SUMMARY_SQL = f"""
WITH sp AS ({SCORE_PORTFOLIO_SQL})
SELECT min(score) AS min_score, max(score) AS max_score, trunc(median(score))::BIGINT AS median_score FROM sp
"""
