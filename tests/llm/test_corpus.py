"""Corpus operators against brute force, the tokenizer libraries and exact round trips."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import rows
from vintagecard.llm import (
    bpe, exact_dedup, language_model, near_duplicates, packing, quality, sharding, token_counts, toxicity, training_order,
)
from vintagecard.llm.tokens import encode, tokenizer_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def counted(items):
    return collections.Counter(items)


def texts_of(odd_rows):
    return [(r[0], r[1] or "") for r in odd_rows]


def test_quality_counts(odd_docs, odd_rows, no_docs):
    want = []
    for doc_id, text in texts_of(odd_rows):
        words = WORD.findall(text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        twice = counted(windows)
        covered = {k for i, w in enumerate(windows) if twice[w] > 1 for k in range(i, i + 8)}
        lines = [s for s in text.split("\n") if WORD.search(s)]
        failed = len(words) < 20 or 100 * len(covered) > 30 * len(words)
        want.append((doc_id, len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered), failed))
    got = rows(quality.rate_quality(odd_docs))
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert counted(tuple(r[n] for n in names) for r in got) == counted(want)
    assert not any(r["kept"] and r["base_failed"] for r in got)
    good = quality.keep_good(odd_docs)
    assert good.columns == odd_docs.columns and good.count() == sum(r["kept"] for r in got)
    assert rows(quality.rate_quality(no_docs)) == []


def test_adaptive_limits_follow_the_source(spark):
    plain = [(i, " ".join(["word", "text", "some", "more"][(i + k) % 4] + str(k) for k in range(40)), "en", "a") for i in range(300)]
    symbols = [(1000 + i, f"{'| ' * 10}" + " ".join(f"cell{k}" for k in range(40)), "en", "tables") for i in range(300)]
    stray = [(2000, symbols[0][1], "en", "a")]
    docs = spark.createDataFrame(plain + symbols + stray, "doc_id long, text string, lang string, source string")
    kept = {r["doc_id"] for r in rows(quality.rate_quality(docs)) if r["kept"]}
    assert 2000 not in kept and {r[0] for r in plain + symbols} <= kept


@pytest.mark.parametrize("size", [100, 199, 200])
def test_limits_of_a_source_do_not_switch_with_its_size(spark, size):
    # Made-up measures: a clean source of tables in a language of plain texts.
    shares = spark.range(2000 + size).selectExpr(
        "id", "'en' AS lang", "if(id < 2000, 'plain', 'tables') AS source", "if(id < 2000, 0.0D, 0.04D) AS symbol_share",
        "0.0D AS dup_line_share", "0.0D AS repeat_share", "5.0D AS mean_word_chars", "false AS base_failed",
    )
    assert quality.judge(shares, quality.adaptive_limits(shares)).where("kept").count() == 2000 + size


def test_exact_duplicates(odd_docs, odd_rows, no_docs):
    groups = collections.defaultdict(list)
    for doc_id, text in texts_of(odd_rows):
        groups[text.translate(LOWER)].append(doc_id)
    got = rows(exact_dedup.find_duplicates(odd_docs))
    want = [
        (i, max((x for x in ids if x is not None), default=None), len(ids), hashlib.sha256(t.encode()).hexdigest())
        for t, ids in groups.items() for i in ids
    ]
    assert counted((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in got) == counted(want)
    assert sum(r["kept"] for r in got) == len(groups)
    kept = rows(exact_dedup.keep_one_of_each(odd_docs))
    assert len(kept) == len(groups) and {(r["text"] or "").translate(LOWER) for r in kept} == set(groups)
    assert rows(exact_dedup.find_duplicates(no_docs)) == []


def test_near_duplicates(odd_docs, odd_rows, no_docs):
    got = rows(near_duplicates.find_near_duplicates(odd_docs))
    assert len(got) == len(odd_rows)
    classes = collections.defaultdict(set)
    for r in got:
        classes[r["class_id"]].add(r["doc_id"])
    assert classes[8] == {8, 9} and classes[1] == {1, 2} and classes[4] == {4} and classes[7] == {7}
    assert {r["n_links"] for r in got if r["doc_id"] in (8, 9)} == {1}
    assert {r["doc_id"] for r in rows(near_duplicates.keep_one_of_each(odd_docs))} >= {1, 3, 4, 7, 8, 11}
    assert rows(near_duplicates.find_near_duplicates(no_docs)) == []


def search_one_node(spark, minima, crowd):
    """The group of each set after a search in which all are in one node."""
    sets = [(i, m.astype(np.uint16).tobytes(), [1]) for i, m in minima.items()]
    group = {i: i for i in minima}
    for a, b in near_duplicates.search(spark.createDataFrame(sets, "set_id long, minima binary, nodes array<long>"), 0.8, 1, crowd).collect():
        group = {i: group[b] if g == group[a] else g for i, g in group.items()}
    return group


def test_no_task_compares_all_leaders_of_a_crowded_node(spark, monkeypatch):
    draw, link, largest = np.random.default_rng(5), near_duplicates.link_to_leaders, []

    def watched(members, *limits):
        largest.append(members.groupBy("node", "part").count().agg({"count": "max"}).first()[0])
        return link(members, *limits)

    monkeypatch.setattr(near_duplicates, "link_to_leaders", watched)
    base = draw.integers(0, 1 << 16, 128)
    minima = {i: np.where(draw.random(128) < 0.1, draw.integers(0, 1 << 16, 128), base) for i in range(300)}
    assert len(set(search_one_node(spark, minima, 5).values())) == 1
    assert len(largest) == 2 and max(largest) <= 50


def test_leaders_of_similar_sets_meet_through_a_third(spark):
    part = {r["id"]: r["part"] for r in spark.range(1, 100).selectExpr("id", "pmod(xxhash64(id), 2) AS part").collect()}
    c = next(i for i in part if part[i] == 1)
    a, x = [i for i in part if part[i] == 0 and i > c][:2]
    b, y = [i for i in part if part[i] == 1 and i > a][:2]
    changed = lambda m, first, until: np.where((np.arange(128) >= first) & (np.arange(128) < until), m + 1000, m)
    minima = {a: np.arange(128)}
    minima[x] = changed(minima[a], 0, 19)
    minima[y] = changed(minima[x], 19, 44)
    minima |= {b: changed(minima[y], 44, 63), c: changed(minima[a], 63, 82)}
    group = search_one_node(spark, minima, 1)
    assert group[x] == group[y]


def test_token_counts(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    got = rows(token_counts.count_tokens(odd_docs, path))
    want = counted((i, len(t.encode()), len(model.encode(t))) for i, t in texts_of(odd_rows))
    assert counted((r["doc_id"], r["n_bytes"], r["n_tokens"]) for r in got) == want
    count, draw = token_counts.CountTransducer(path), np.random.default_rng(1)
    for _ in range(300):
        text = "".join(draw.choice(list("aehinort   \n.,1é字"), draw.integers(0, 60)))
        assert count(text, chunk_chars=int(draw.integers(1, 20))) == len(model.encode(text))
    assert rows(token_counts.count_tokens(no_docs, path)) == []


def test_bpe_ids_and_round_trip(odd_docs, odd_rows, no_docs):
    path = tokenizer_path("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    want = []
    for doc_id, text in texts_of(odd_rows):
        ids = library.encode(text, add_special_tokens=False).ids
        want.append((doc_id, len(ids), digest(",".join(map(str, ids))), digest(library.decode(ids, skip_special_tokens=False))))
    got = rows(bpe.encode_and_decode(odd_docs, path))
    assert counted(tuple(r.values()) for r in got) == counted(want)
    assert rows(bpe.encode_and_decode(no_docs, path)) == []


@pytest.mark.parametrize("limits", [{}, {"max_docs": 3}, {"max_tokens": 512}])
def test_packing_keeps_every_limit(odd_docs, odd_rows, limits):
    path = tokenizer_path("byte_bpe_50k.tiktoken")
    got = rows(packing.pack(odd_docs, path, **limits))
    size = limits.get("max_tokens", 2048)
    by_sequence = collections.defaultdict(list)
    for r in got:
        by_sequence[r["sequence_id"]].append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        pieces.sort()
        ends = np.cumsum([n for _, n in pieces])
        assert [o for o, _ in pieces] == [0, *ends[:-1]] and ends[-1] <= size and len(pieces) <= limits.get("max_docs", size)
    assert sum(r["length"] for r in got) == sum(len(encode(t, path)) + 1 for _, t in texts_of(odd_rows))


def test_packing_reaches_the_lower_bound():
    draw = np.random.default_rng(3)
    lengths = dict(zip(*map(lambda x: x.tolist(), np.unique(draw.integers(1, 900, 20_000), return_counts=True))))
    plan = packing.plan_packing(lengths, 2048, 2048, 2048**2, (1.0, 0.1, 0.1))
    last = 0
    for i, (length, number, first, per, _) in enumerate(plan):
        until = next((n for l, n, *_ in plan[i + 1 : i + 2] if l == length), lengths[length])
        last = max(last, first + -(-(until - number) // per))
    assert last <= math.ceil(sum(k * v for k, v in lengths.items()) / 2048) * 1.005


def test_shards(odd_docs, odd_rows, no_docs):
    got = rows(sharding.assign_shards(odd_docs, shards=3))
    want = counted((i, len(t.encode()) + 8, zlib.crc32(t.encode())) for i, t in texts_of(odd_rows))
    assert counted((r["doc_id"], r["size"], r["text_crc32"]) for r in got) == want
    slots = collections.defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert rows(sharding.assign_shards(no_docs)) == []


def test_language_model(odd_docs, odd_rows, no_docs):
    words = [[*WORD.findall(t.translate(LOWER)), None] for _, t in texts_of(odd_rows)]
    held = [i is not None and zlib.crc32(str(i).encode()) % 7 == 2 for i, _ in texts_of(odd_rows)]
    count = counted(w for ws, h in zip(words, held) if not h for w in ws)
    total = sum(count.values())
    base = lambda ws: sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws)
    want = counted((r[0], h, len(ws), sum(count[w] > 0 for w in ws), round(base(ws), 5)) for r, ws, h in zip(odd_rows, words, held))
    got = rows(language_model.score_texts(odd_docs))
    assert counted((r["doc_id"], r["held_out"], r["n_tokens"], r["n_known"], round(r["base_score"], 5)) for r in got) == want
    assert all(r["score"] < 0 and r["train_tokens"] == total for r in got)
    assert rows(language_model.score_texts(no_docs)) == []


def test_language_model_counts_pairs_after_rare_words_too(spark, monkeypatch):
    draw = np.random.default_rng(4)
    # Made-up texts in which every word but the most frequent ones settles the next one.
    texts = [(i, " ".join(f"a{k} b{k} c{k} the" for k in draw.zipf(1.3, 30) % 500)) for i in range(200)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    scores = lambda: {r["doc_id"]: (r["n_known"], round(r["base_score"], 5), round(r["score"], 5)) for r in rows(language_model.score_texts(docs))}
    all_at_hand = scores()
    monkeypatch.setattr(language_model, "FREQUENT", 64)
    monkeypatch.setattr(language_model, "CORE", 16)
    assert scores() == all_at_hand


def test_language_model_beats_word_counts_on_held_out_texts(spark, sf001):
    got = [r for r in rows(language_model.document_scores(spark, sf001)) if r["held_out"]]
    assert sum(r["score"] for r in got) > 0.95 * sum(r["base_score"] for r in got)


def test_training_order_round_trip(spark, odd_docs, odd_rows, no_docs, tmp_path):
    path, folder = tokenizer_path("byte_bpe_50k.tiktoken"), str(tmp_path / "shards")
    got = rows(training_order.write_training_order(odd_docs, path, folder, length=128, shard_sequences=16))
    assert sorted(r["slot"] for r in got) == list(range(len(got)))
    read = list(training_order.read_sequences(folder, 0, len(got), length=128, shard_sequences=16))
    assert all(zlib.crc32(read[r["slot"]].tobytes()) == r["ids_crc32"] for r in got)
    want = counted(i for _, t in texts_of(odd_rows) for i in encode(t, path).tolist())
    found = counted(np.concatenate(read).tolist())
    assert {k: v for k, v in found.items() if k != 50256} == {k: v for k, v in want.items() if k != 50256}
    assert rows(training_order.write_training_order(no_docs, path, str(tmp_path / "none"))) == []


@pytest.mark.parametrize("size", [1, 2, 3, 100, 1025])
def test_training_slots_are_a_permutation(size):
    slots = training_order.training_slots(np.arange(size), size, key=7)
    assert sorted(slots.tolist()) == list(range(size))
    assert size < 100 or slots.tolist() != training_order.training_slots(np.arange(size), size, key=8).tolist()


def test_toxicity_grammar_and_learning(spark, odd_docs, no_docs):
    # Made-up insults; the labels are made for the test.
    texts = [(i, f"you are a {'blorgh' if i % 4 == 0 else 'friend'} number{i}. the end", int(i % 4 == 0)) for i in range(400)]
    docs = spark.createDataFrame([t[:2] for t in texts], "doc_id long, text string")
    labels = spark.createDataFrame([(t[0], t[2]) for t in texts], "doc_id long, toxic int")
    got = {r["doc_id"]: r for r in rows(toxicity.score_toxicity(docs, labels))}
    assert all(got[i]["predicted"] == y for i, _, y in texts)
    assert {r["predicted"] for r in rows(toxicity.score_toxicity(odd_docs, labels.where("doc_id > 100")))} == {0}
    assert toxicity.drop_toxic(docs, labels).count() == 300 and rows(toxicity.score_toxicity(no_docs, labels)) == []
    match = toxicity.Matcher({"=blorgh": 2.0})
    names = lambda text: {p for p, w in zip(toxicity.PATTERNS, match(text)) if w}
    assert names("a blorgh") == {"plain"} and names("you blorgh") == {"targeted"} and names("not a blorgh") == {"negated"}
    assert names("he said blorgh") == {"reported"} and names("not now. blorgh") == {"plain"}


@pytest.mark.parametrize("text, patterns", [
    # Made-up sentences.
    ("I will kill you", {"threat"}), ("We're going to hurt them!", {"threat"}), ("Just go and kill yourself", {"threat"}),
    ("I will not hurt you", {"negated"}), ("She said: I'll kill you", {"reported"}),
    ("Ich werde dich morgen töten und das ist sicher", {"threat"}), ("Je vais te tuer, et la police est loin", {"threat"}),
    ("Te voy a matar", {"threat"}), ("Voy a matarte en la calle", {"threat"}),
    ("Die Kinder spielen und sie lachen", set()), ("Batman will beat them in chess", set()), ("Batman will kill them", set()),
    ("We will destroy the files you sent", set()), ("I will help you kill time", set()), ("I think he will hurt you", set()),
])
def test_threats_need_all_their_parts(text, patterns):
    assert {p for p, w in zip(toxicity.PATTERNS, toxicity.Matcher({})(text)) if w} == patterns


def test_a_threat_counts_without_examples(spark):
    docs = spark.createDataFrame([(1, "I will kill you."), (2, "I will call you.")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, toxic int")
    assert {r["doc_id"]: r["predicted"] for r in rows(toxicity.score_toxicity(docs, none))} == {1: 1, 2: 0}


def test_toxicity_on_held_out_texts(spark, sf001):
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet")).where("toxic IS NOT NULL").select("doc_id", "toxic")
    scored = toxicity.document_toxicity(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    toxic, clean = (scored.loc[scored["toxic"] == y, "score"].to_numpy() for y in (1, 0))
    wins = (toxic[:, None] > clean).mean() + (toxic[:, None] == clean).mean() / 2
    assert wins > 0.75 and scored.loc[scored["toxic"] == 0, "predicted"].mean() < 0.05


def test_tokenizer_folder_is_a_setting(monkeypatch):
    monkeypatch.setenv("TOKENIZER_DIR", "/somewhere")
    assert tokenizer_path("a.json") == os.path.join("/somewhere", "a.json")
