"""Toxicity by a weighted finite-state pattern grammar.

The function words of a text tell its language, and the words of that language
are mapped to symbols: insult, negation, report, target, and the parts of a
threat.  Small transducers for each follow the symbols of a clause side by side;
their composition decides which pattern the clause completes: an insult said
plainly or aimed at somebody, a threat, or either of them negated or reported
from somebody else.  A threat needs all its parts in order: somebody who speaks,
an intent, a harmful act and the person it is meant for.  A text is scored by its
matched clauses, not by isolated words.

Insults are learned from labelled texts: whole words and word beginnings that
toxic texts have far more often than others.  How much each pattern counts is
learned from the same texts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagecard.llm.text import documents, only, saved, whole
from vintagecard.session import read_input

#: Words that carry a symbol of the grammar, by language; "common" words only tell the language.
#: A "vow" is speaker and intent in one word, a "deed" act and target.  "act" comes before its target, "last act" after it.
LANGUAGES = {
    "en": {
        "common": "the of and to in is that for it was are",
        "speaker": "i we",
        "intent": "will ll shall going gonna",
        "act": "kill murder hurt destroy strangle stab cripple",
        "target": "you your him them",
        "other": "he she they",
        "self": "yourself yourselves",
        "negation": "not t never no nobody",
        "report": "said says called wrote quoted claimed",
    },
    "de": {
        "common": "der die das und ist in den von zu mit ein eine",
        "speaker": "ich wir",
        "intent": "werde werden will wollen",
        "last act": "töten umbringen vernichten erschlagen erwürgen erstechen verprügeln",
        "target": "dich dir dein euch ihn sie",
        "other": "du er ihr",
        "negation": "nicht nie niemals kein keine niemand",
        "report": "sagte sagt nannte schrieb behauptete",
    },
    "fr": {
        "common": "le la les des et est un une en que pour",
        "speaker": "je j nous",
        "intent": "vais allons veux voulons",
        "last act": "tuer détruire frapper massacrer étrangler",
        "target": "te t toi vous ton votre",
        "other": "tu il elle ils elles",
        "negation": "pas jamais aucun aucune personne",
        "report": "dit appelé écrit prétendu",
    },
    "es": {
        "common": "el la los las de que y en un una es por",
        "speaker": "yo nosotros",
        "vow": "voy vamos",
        "last act": "matar golpear destruir estrangular",
        "deed": "matarte matarlos mataros golpearte destruirte",
        "target": "te ti os usted ustedes",
        "other": "tú él ella ellos",
        "negation": "no nunca jamás ningún nadie",
        "report": "dijo llamó escribió afirmó",
    },
}
TOKEN = re.compile(r"[^\W\d_]+|[.!?;\n]")
CLAUSE_END = frozenset(".!?;\n")
PATTERNS = ("plain", "targeted", "negated", "reported", "threat")
STEM_LENGTHS = (4, 5, 6)
#: Without one of these symbols, or an insult, no pattern can be completed.
HARMS = frozenset(["act", "last act", "deed"])


Machine = dict[tuple[int, str], int]


def switch(*symbols: str) -> Machine:
    """A transducer that moves from state 0 to 1 when it reads one of the symbols."""
    return {(0, s): 1 for s in symbols}


THREATENED = 9
#: States: 1 speaker; 2 intent; 3 act, whose target must follow at once; 4 target, whose act may follow;
#: 5 target before a speaker; 6 command, whose target must follow at once.
THREAT: Machine = {
    (0, "speaker"): 1, (5, "speaker"): 1, (1, "intent"): 2, (0, "vow"): 2, (1, "vow"): 2,
    (2, "act"): 3, (3, "target"): THREATENED, (3, "gap"): 0,
    (2, "target"): 4, (4, "last act"): THREATENED, (2, "deed"): THREATENED,
    (0, "target"): 5, (1, "target"): 5, (5, "vow"): 4,
    (0, "act"): 6, (6, "self"): THREATENED, (6, "gap"): 0,
} | {(state, "other"): 0 for state in range(1, 7)}


def compose(*machines: Machine) -> dict[tuple[tuple[int, ...], str], tuple[int, ...]]:
    """The product of the machines: one step moves each of them, or leaves it where it is."""
    symbols = {s for m in machines for _, s in m}
    states = product(*[sorted({q for (p, _), r in m.items() for q in (p, r)}) for m in machines])
    return {(q, s): tuple(m.get((p, s), p) for m, p in zip(machines, q)) for q in states for s in symbols}


GRAMMAR = compose(switch("negation"), switch("report"), switch("target", "other", "self"), THREAT)


def match_clause(symbols: list[tuple[int, str, float]]) -> Iterator[tuple[str, float]]:
    """The patterns that a clause completes, with their weights.

    ``symbols`` are the word's place, its symbol and its weight.  Other words in
    between are a gap.
    """
    state, hits, last = (0, 0, 0, 0), [], -1
    for place, symbol, weight in symbols:
        if place > last + 1:
            state = GRAMMAR[state, "gap"]
        last = place
        if symbol == "insult":
            hits.append((symbol, state, weight))
            continue
        before, state = state, GRAMMAR[state, symbol]
        if state[3] == THREATENED != before[3]:
            hits.append(("threat", state, weight))
    for symbol, (negated, reported, *_), weight in hits:
        pattern = "threat" if symbol == "threat" else "targeted" if state[2] else "plain"
        yield ("negated" if negated else "reported" if reported else pattern), weight


def languages_by_word() -> dict[str, list[str]]:
    """The languages in which a word is a function word."""
    found: dict[str, list[str]] = {}
    for language, symbols in LANGUAGES.items():
        for word in " ".join(symbols.values()).split():
            found.setdefault(word, []).append(language)
    return found


class Matcher:
    """Sums of pattern weights of whole texts, for one insult lexicon."""

    def __init__(self, insults: dict[str, float], cache_words: int = 500_000):
        self.insults, self.cache_words = insults, cache_words
        self.symbols = {
            language: {w: symbol for symbol, words in symbols.items() if symbol != "common" for w in words.split()}
            for language, symbols in LANGUAGES.items()
        }
        self.languages = languages_by_word()
        self.known: dict[str, float] = {}

    def insult(self, word: str) -> float:
        """Weight of a word as an insult, 0 for others."""
        if word not in self.known:
            if len(self.known) >= self.cache_words:
                self.known.clear()
            stems = ["=" + word, *(word[:n] for n in STEM_LENGTHS if len(word) >= n)]
            self.known[word] = max((self.insults.get(s, 0.0) for s in stems), default=0.0)
        return self.known[word]

    def language(self, words: Counter[str]) -> str:
        """The language with most function words in the text; the first one if there are none."""
        votes = dict.fromkeys(LANGUAGES, 0)
        for word in self.languages.keys() & words.keys():
            for language in self.languages[word]:
                votes[language] += words[word]
        return max(votes, key=votes.__getitem__)

    def __call__(self, text: str) -> list[float]:
        words = [*TOKEN.findall(text.lower()), "."]
        counts = Counter(words)
        insults = {w: ("insult", weight) for w in counts if (weight := self.insult(w))}
        symbols = self.symbols[self.language(counts)]
        marked = {w: (symbol, 1.0) for w, symbol in symbols.items() if w in counts} | insults
        if not insults and HARMS.isdisjoint(symbol for symbol, _ in marked.values()):
            return [0.0] * len(PATTERNS)
        marked |= dict.fromkeys(CLAUSE_END, ("end", 0.0))
        sums, clause = dict.fromkeys(PATTERNS, 0.0), []
        for place, word in enumerate(words):
            if word not in marked:
                continue
            symbol, weight = marked[word]
            if symbol != "end":
                clause.append((place, symbol, weight))
            elif clause:
                for pattern, weight in match_clause(clause):
                    sums[pattern] += weight
                clause = []
        return [sums[p] for p in PATTERNS]


def learn_insults(
    labelled: DataFrame, min_weight: float = 4.0, min_share: float = 0.01, min_words: int = 5
) -> dict[str, float]:
    """Words (as ``=word``) and word beginnings typical of toxic texts, with log odds as weights.

    The odds compare how many distinct words of a text match, in toxic and in
    clean texts.  A match in fewer than two toxic texts, or in less than
    ``min_share`` of them, teaches nothing.
    """
    texts = labelled.dropDuplicates(["text"]).withColumn("id", F.xxhash64("text"))
    word_list = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != ""))
    stems = [F.transform(word_list, lambda w: F.concat(F.lit("="), w))] + [
        F.transform(F.filter(word_list, lambda w, n=n: F.char_length(w) >= n), lambda w, n=n: F.substring(w, 1, n))
        for n in STEM_LENGTHS
    ]
    counts = (
        texts.select("id", "toxic", F.explode(reduce(lambda a, b: F.concat(a, b), stems)).alias("stem"))
        .groupBy("stem", "id").agg(F.max("toxic").alias("toxic"), F.count("*").alias("words"))
        .groupBy("stem")
        .agg(
            F.sum("toxic").alias("texts"),
            F.sum(F.col("toxic") * F.col("words")).alias("toxic"),
            F.sum((1 - F.col("toxic")) * F.col("words")).alias("clean"),
        )
    )
    totals = texts.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    toxic, clean = totals[0] or 0, totals[1] or 0
    odds = F.log((F.col("toxic") + 0.5) / (toxic + 1)) - F.log((F.col("clean") + 0.5) / (clean + 1))
    typical = counts.where((F.col("toxic") >= min_words) & (F.col("texts") >= max(2, min_share * toxic)))
    return {r["stem"]: r["weight"] for r in typical.withColumn("weight", odds).where(F.col("weight") >= min_weight).collect()}


def fit_weights(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Logistic weights (intercept first) by penalised Newton steps.

    The penalty draws the intercept to -3 and the weight of threats to 5: without
    evidence a text is clean, unless it has a threat.
    """
    x = np.hstack([np.ones((len(x), 1)), x])
    prior = np.array([-3.0] + [5.0 if p == "threat" else 0.0 for p in PATTERNS])
    w = prior.copy()
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge @ (w - prior))
        w += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return w


def squash(sums: np.ndarray) -> np.ndarray:
    """Pattern sums on a log scale, so that long texts don't dominate."""
    return np.log1p(sums)


def held_out(doc_id: Column) -> Column:
    """The quarter of the documents that never teaches the model."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def pattern_sums(texts: DataFrame, insults: dict[str, float]) -> DataFrame:
    """Add the five pattern sums to a table whose columns include ``text``; drops the text."""
    keep = [f for f in texts.schema.fields if f.name != "text"]
    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in keep] + [f"{p} double" for p in PATTERNS])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        match = Matcher(insults)
        for batch in batches:
            sums = pd.DataFrame([match(t) for t in batch["text"]], columns=PATTERNS, index=batch.index, dtype=float)
            yield pd.concat([batch.drop(columns="text"), sums], axis=1)

    return texts.mapInPandas(run, schema)


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = 20_000) -> tuple[dict[str, float], np.ndarray]:
    """Insult lexicon and pattern weights from labelled documents.

    At most ``sample_rows`` labels are used, chosen by a hash of the id, so the
    training data has a fixed bound.  Held-out documents and NULL labels are
    left out; of repeated labels the higher counts.
    """
    teaching = (
        labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
        .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    )
    labelled = saved(
        only(docs, "doc_id", "text").join(F.broadcast(teaching), "doc_id").select(whole(F.col("text")).alias("text"), "toxic"),
        "labelled",
    )
    insults = learn_insults(labelled)
    rows = pattern_sums(labelled, insults).toPandas()
    return insults, fit_weights(squash(rows[list(PATTERNS)].to_numpy(dtype=float)), rows["toxic"].to_numpy(dtype=float))


def probability(weights: np.ndarray) -> Column:
    """Logistic score of the pattern sums, as a column."""
    z = F.lit(float(weights[0]))
    for name, w in zip(PATTERNS, weights[1:]):
        z = z + float(w) * F.log1p(F.col(name))
    return 1 / (1 + F.exp(-z))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document: doc_id, held_out, score in [0, 1], predicted (1 from ``threshold``).

    NULL, empty and blank texts match no pattern and get the base score.
    Repeated rows get equal scores.  Without labels, or without toxic ones, all
    texts without a threat get the same low score.  An empty table gives an empty
    result.  The columns for language and source are not used.
    """
    insults, weights = learn(docs, labels)
    texts = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), whole(F.col("text")).alias("text"))
    score = probability(weights)
    return pattern_sums(texts, insults).select(
        "doc_id", "held_out", score.alias("score"), (score >= threshold).cast("int").alias("predicted"), *PATTERNS
    )


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents scored below ``threshold``, with their columns as they came."""
    insults, weights = learn(docs, labels)

    @F.pandas_udf(", ".join(f"{p} double" for p in PATTERNS))
    def sums(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        match = Matcher(insults)
        for batch in texts:
            yield pd.DataFrame([match(t) for t in batch], columns=PATTERNS, dtype=float)

    scored = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), sums(whole(F.col("text"))).alias("_sums"))
    return scored.select("_doc", "_sums.*").where(probability(weights) < threshold).select("_doc.*")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels beside them."""
    return score_toxicity(documents(spark, data_dir), read_input(spark, data_dir, "labels"))
