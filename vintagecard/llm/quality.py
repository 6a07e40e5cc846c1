"""Document quality rules with thresholds that follow each language and source.

Fixed rules drop very short and very repetitive texts.  The other limits are
not fixed: quantile sketches of each measure are built per language and source
and turned into fences around the usual range.  The smaller a source, the more
its language counts.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import BLANKS, documents, matching_rows, only, saved, whole, word_hashes

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

#: Measure, its least spread, and whether low values are odd as well as high ones.
#: The least spread keeps a group in which nearly all texts agree from rejecting small deviations.
MEASURES = {
    "symbol_share": (0.005, False),
    "dup_line_share": (0.10, False),
    "repeat_share": (0.08, False),
    "mean_word_chars": (0.20, True),
}


def measure(docs: DataFrame) -> DataFrame:
    """Add word, symbol, line and repetition counts to each document.

    ``n_repeat_words`` counts the words that lie in an eight-word window found
    twice or more in the text, the first occurrence included.  Helper columns
    start with an underscore and are dropped again.
    """
    text = whole(F.col("text"))
    columns = [F.col(f"`{c}`") for c in docs.columns]
    lines = F.transform(
        F.filter(F.split(text, "\n"), lambda s: F.btrim(s, F.lit(BLANKS)) != ""), lambda s: F.xxhash64(s)
    )
    df = docs.select(
        *columns,
        F.char_length(text).alias("_chars"),
        F.char_length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
        F.char_length(F.translate(text, SYMBOLS, "")).alias("_plain_chars"),
        lines.alias("_lines"),
        word_hashes(F.col("text")).alias("_words"),
    )
    windows = F.when(
        F.size("_words") >= WINDOW,
        F.transform(
            F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))
        ),
    ).otherwise(F.array().cast("array<bigint>"))
    df = df.withColumn("_windows", windows)
    # Sort (hash, position) only where some window occurs twice; NULL elsewhere.
    df = df.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_windows")) < F.size("_windows"),
            F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same_as_next = F.zip_with("_sorted", F.slice("_sorted", 2, F.size("_sorted")), lambda a, b: F.coalesce(a["h"] == b["h"], F.lit(False)))
    df = df.withColumn("_same", same_as_next)
    marked = F.zip_with(
        F.zip_with("_same", F.concat(F.array(F.lit(False)), F.col("_same")), lambda a, b: F.coalesce(a, F.lit(False)) | b),
        F.col("_sorted"),
        lambda hit, s: F.when(hit, s["i"]),
    )
    df = df.withColumn("_starts", F.sort_array(F.array_compact(marked)))
    covered = F.zip_with(
        "_starts", F.slice("_starts", 2, F.size("_starts")), lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW)))
    )
    repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda acc, x: acc + x), F.lit(0))
    n_words = F.size("_words")
    return df.select(
        *columns,
        n_words.cast("long").alias("n_words"),
        "word_chars",
        (F.col("_chars") - F.col("_plain_chars")).cast("long").alias("n_symbols"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size("_lines").cast("long").alias("n_lines"),
        repeat.cast("long").alias("n_repeat_words"),
    )


def with_shares(measured: DataFrame) -> DataFrame:
    """Add the four measures that the fences judge, and the fixed rules' verdict."""
    def share(part: str, of: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part).cast("double"), F.col(of)), F.lit(0.0))

    return measured.withColumns({
        "symbol_share": share("n_symbols", "word_chars"),
        "dup_line_share": share("n_dup_lines", "n_lines"),
        "repeat_share": share("n_repeat_words", "n_words"),
        "mean_word_chars": share("word_chars", "n_words"),
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
    })


def adaptive_limits(shares: DataFrame, full_rows: int = 200, width: float = 3.0) -> DataFrame:
    """Lower and upper limit of each measure per (lang, source).

    The limits lie ``width`` spreads outside the quartiles, a spread being the
    interquartile range or the measure's least spread.  The quartiles of a source
    with fewer than ``full_rows`` texts are blended with those of its language,
    and those of a language with fewer with those of all texts.  A group's own
    weight grows with the square root of its texts, as its quartiles get surer,
    so the limits change gradually with its size.  NULL languages and sources are
    groups like any other.
    """
    judged = shares.where(~F.col("base_failed"))
    by_source = judged.groupBy("lang", "source").agg(
        F.count("*").alias("rows"), *[F.kll_sketch_agg_double(m).alias(m) for m in MEASURES]
    )
    by_source = saved(by_source, "quality-sketches")
    merged = [F.sum("rows").alias("rows"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    levels = by_source.select("lang", "source", "rows", *MEASURES).alias("s")
    by_lang = by_source.groupBy("lang").agg(*merged).alias("l")
    overall = by_source.agg(*merged).alias("a")
    joined = levels.join(by_lang, F.col("s.lang").eqNullSafe(F.col("l.lang"))).join(F.broadcast(overall))

    def limits(measure_name: str) -> list[Column]:
        least, two_sided = MEASURES[measure_name]

        def quantile(share: float) -> Column:
            source, lang, every = (F.kll_sketch_get_quantile_double(F.col(f"{t}.{measure_name}"), F.lit(share)) for t in "sla")
            own, of_lang = (F.least(F.lit(1.0), F.sqrt(F.col(f"{t}.rows") / full_rows)) for t in "sl")
            return own * source + (1 - own) * (of_lang * lang + (1 - of_lang) * every)

        low, high = quantile(0.25), quantile(0.75)
        spread = F.greatest(high - low, F.lit(least))
        floor = low - width * spread if two_sided else F.lit(float("-inf"))
        return [floor.alias(f"{measure_name}_min"), (high + width * spread).alias(f"{measure_name}_max")]

    return joined.select(
        F.col("s.lang").alias("_lang"), F.col("s.source").alias("_source"), *[c for m in MEASURES for c in limits(m)]
    )


def judge(shares: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``kept``: the fixed rules pass and every measure lies within its limits."""
    inside = F.lit(True)
    for m in MEASURES:
        inside = inside & F.col(m).between(F.col(f"{m}_min"), F.col(f"{m}_max"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    return shares.join(limits, same, "left").withColumn(
        "kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(True))
    )


def rate_quality(docs: DataFrame) -> DataFrame:
    """Counts, measures and verdict of every document.

    NULL and blank texts have zero words and fail the fixed rules.  Repeated
    rows are judged alike and all returned.  An empty table gives an empty
    result.  Only doc_id, text, lang and source are read.
    """
    measured = measure(only(docs, "doc_id", "text", "lang", "source"))
    shares = with_shares(saved(measured.drop("text"), "quality-measures"))
    return judge(shares, adaptive_limits(shares)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        *MEASURES,
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their columns as they came; repeated rows stay or go together.

    Only the measures are kept between the two passes, never the texts.
    """
    def own(row: Column | DataFrame) -> Column:
        return F.xxhash64(whole(row["text"]), *[F.coalesce(row[c], F.lit("\0")) for c in ("lang", "source")])

    rows = only(docs, "doc_id", "text", "lang", "source")
    measured = saved(measure(rows.withColumn("own", own(rows))).drop("text"), "quality-measures")
    shares = with_shares(measured)
    good = judge(shares, adaptive_limits(shares)).where("kept").select("doc_id", "own").distinct()
    return matching_rows(docs, good, own, once=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return rate_quality(documents(spark, data_dir))
