"""Benchmark passages, lexical search and token alignment against brute force."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re

import pytest
import sentencepiece
from tokenizers import Tokenizer

from tests.conftest import rows
from tests.llm.conftest import prose
from vintagecard.llm import decontamination, lexical_search, token_alignment
from vintagecard.llm.tokens import tokenizer_path

TERM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
FIELDS = "item_id long, text string, row long, doc_id string"


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


@pytest.fixture(scope="module")
def items(odd_rows):
    """Made-up questions: cut from documents, too short, blank, repeated, without an id."""
    long_text, near = odd_rows[6][1].split(), odd_rows[7][1].split()
    texts = [
        (1, " ".join(long_text[100:130])), (1, " ".join(long_text[100:130])), (2, "- ".join(near[5:15]).upper().replace("É", "é")), (3, " ".join(near[20:29])),
        (4, "Words, ONLY"), (5, None), (6, " .,"), (7, prose(99, 40)), (None, " ".join(long_text[120:140])), (10, " ".join(near[7:40])), (10, "three words"),
    ]
    return [(i, t, k, "clash") for k, (i, t) in enumerate(texts)]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_passages(spark, odd_docs, odd_rows, no_docs, items, block_bytes):
    table = spark.createDataFrame(items, FIELDS)
    got = rows(decontamination.find_passages(odd_docs, table, block_bytes=block_bytes))
    want = []
    for doc_id, text in [(r[0], r[1]) for r in odd_rows]:
        words, hit, found = terms(text), set(), set()
        for item, passage, *_ in items:
            of_item = terms(passage)
            n = min(10, len(of_item))
            windows = {tuple(of_item[i : i + n]) for i in range(len(of_item) - n + 1)} if n else set()
            for i in range(len(words)):
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    found.add(str(item) if item is not None else None)
        want.append((doc_id, len(words), len(hit), frozenset(found)))
    assert collections.Counter((r["doc_id"], r["n_words"], r["n_hit"], frozenset(r["item_ids"])) for r in got) == collections.Counter(want)
    texts = collections.defaultdict(list)
    for r in odd_rows:
        texts[r[0]].append(r[1] or "")
    for r in got:  # the spans hold exactly the matched words of the original
        assert any(len(terms(" ".join(t[s["start"] : s["end"]] for s in r["spans"]))) == r["n_hit"] for t in texts[r["doc_id"]])
    assert rows(decontamination.find_passages(no_docs, table)) == []
    none = rows(decontamination.find_passages(odd_docs, table.limit(0)))
    assert len(none) == len(odd_rows) and not any(r["n_hit"] for r in none)


@pytest.mark.parametrize("top, block_bytes", [(50, 1 << 20), (3, 200)])
def test_search(spark, odd_docs, odd_rows, no_docs, items, top, block_bytes):
    table = spark.createDataFrame(items, FIELDS)
    counts = [(r[0], collections.Counter(terms(r[1]))) for r in odd_rows]
    counts = [(i, c) for i, c in counts if c]
    n_docs, all_terms = len(counts), sum(c.total() for _, c in counts)
    want = []
    for item in {r[0] for r in items}:
        asked, scored = {w for r in items if r[0] == item for w in terms(r[1])}, []
        for doc_id, count in counts:
            m, score = 50 + 50 * count.total() * n_docs // all_terms, 0
            for word in asked:
                df = sum(word in c for _, c in counts)
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
                score += weight * (1_000_000_000 * count[word] // (1000 * count[word] + 20 * m))
            if score > 0:
                scored.append((-score, doc_id is None, doc_id))
        want += [(item, k + 1, doc_id, -score) for k, (score, _, doc_id) in enumerate(sorted(scored)[:top])]
    got = rows(lexical_search.search(odd_docs, table, top, block_bytes))
    assert collections.Counter((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in got) == collections.Counter(want)
    assert rows(lexical_search.search(no_docs, table)) == [] == rows(lexical_search.search(odd_docs, table.limit(0)))


def test_search_skips_groups_only_when_safe(spark):
    """Made-up documents with ties across many masks, more of them than the list holds."""
    docs = [(i, " ".join(f"w{k}" for k in range(9) if i % 512 >> k & 1) + " x" * (i % 7)) for i in range(3000)]
    got = rows(lexical_search.search(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(1, "w0 w1 w2 w3 w4 w5 w6 w7 w8")], "item_id long, text string")))
    counts = [(i, collections.Counter(t.split())) for i, t in docs if t.split()]
    n, total = len(counts), sum(c.total() for _, c in counts)
    df = collections.Counter(w for _, c in counts for w in c)
    weight = {w: math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) for w in df if w != "x"}
    score = lambda c: sum(weight[w] * (10**9 // (1000 + 20 * (50 + 50 * c.total() * n // total))) for w in c if w != "x")
    assert [(r["score"], r["doc_id"]) for r in got] == [(-s, i) for s, i in sorted((-score(c), i) for i, c in counts)[:50]]


def test_alignment(odd_docs, odd_rows, no_docs):
    folder = os.environ["TOKENIZER_DIR"]
    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    from vintagecard.llm.bpe import byte_characters

    to_byte = byte_characters()
    cut, links = [], collections.Counter()
    for doc_id, text in [(r[0], r[1] or "") for r in odd_rows]:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text)
        data_a = [bytes(to_byte[c] for c in first.id_to_token(i)) for i in a]
        pieces = [second.id_to_piece(i) for i in b]
        data_b = [bytes([int(p[3:-1], 16)]) if re.fullmatch("<0x..>", p) else p.replace("▁", " ").encode() for p in pieces]
        if b"".join(data_a) != b"".join(data_b) or b"".join(data_a) != f" {text}".encode() or not text:
            cut.append((doc_id, 0, 0, []))
            continue
        ends = [{sum(map(len, data[: k + 1])): k for k in range(len(data))} if len(data) < 3000 else None for data in (data_a, data_b)]
        for side, data in enumerate((data_a, data_b)):
            if ends[side] is None:
                at, ends[side] = 0, {}
                for k, piece in enumerate(data):
                    at += len(piece)
                    ends[side][at] = k
        groups, i, j = [], 0, 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            x, y = ends[0][end] + 1, ends[1][end] + 1
            groups.append((a[i:x], b[j:y]))
            links[a[x - 1], b[y - 1]] += 1
            i, j = x, y
        cut.append((doc_id, len(a), len(b), groups))
    most = collections.Counter()
    for (_, b), n in links.items():
        most[b] = max(most[b], n)
    want = []
    for doc_id, n_a, n_b, groups in cut:
        pairs = [(a[-1], b[-1]) for a, b in groups]
        line = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        want.append((
            doc_id, n_a, n_b, len(groups), len(groups), sum(links[p] == most[p[1]] for p in pairs), sum(links[p] for p in pairs),
            hashlib.sha256(line.encode()).hexdigest() if groups else "",
        ))
    paths = tokenizer_path("byte_bpe_50k.tiktoken"), tokenizer_path("piece_bpe_32k.model")
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    got = rows(token_alignment.align_tokens(odd_docs, *paths))
    assert collections.Counter(tuple(r[n] for n in names) for r in got) == collections.Counter(want)
    assert rows(token_alignment.align_tokens(no_docs, *paths)) == []


def test_bitmaps_keep_every_link():
    """Bitmaps of rare and of common pairs, with repeats, give back their links."""
    import numpy as np

    draw = np.random.default_rng(1)
    pairs = np.r_[draw.integers(0, 50, 20_000) << 24 | 3, np.full(9000, 7 << 24 | 9)]
    places = np.r_[draw.integers(0, 60, 20_000), draw.integers(0, token_alignment.BLOCK, 9000)]
    found = token_alignment.bitmaps(pairs, places)
    row, place = token_alignment.places_of(found["docs"])
    a, b, plane = (found[c].to_numpy()[row].astype(np.int64) for c in ("a", "b", "plane"))
    links = collections.Counter()
    for key, k in zip(zip((a << 24 | b).tolist(), place.tolist()), plane.tolist()):
        links[key] += 1 if k == 0 else 1 << (k - 1)
    assert links == collections.Counter(zip(pairs.tolist(), places.tolist()))
    assert found["n_docs"].to_numpy().sum() == len(row)
