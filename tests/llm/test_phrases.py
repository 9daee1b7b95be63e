"""Phrase mining against a plain count of every phrase."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from towerlens.llm import phrases

SCHEMA = "doc_id long, text string, lang string, phrase string, n long"


def plain_phrases(rows: list[tuple], least: int, reported: int) -> list[tuple]:
    counts: dict[str, Counter] = defaultdict(Counter)
    totals: Counter = Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m.group().lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, own in counts.items():
        candidates = {p: n for p, n in own.items() if len(p) > 1 and n >= least}
        inside = {
            q[i:j] for q, n in candidates.items() for i in range(len(q)) for j in range(i + 1, len(q) + 1) if j - i < len(q) and own[q[i:j]] <= n
        }
        scored = []
        for phrase, a in candidates.items():
            if phrase not in inside:
                n = totals[lang]
                score, _, left, right = min(
                    (1000 * a * n // (own[phrase[:k]] * own[phrase[k:]]), k, own[phrase[:k]], own[phrase[k:]]) for k in range(1, len(phrase))
                )
                scored.append((-score, -a, " ".join(phrase).encode(), left, right, n))
        for rank, (score, a, phrase, left, right, n) in enumerate(sorted(scored)[:reported], 1):
            found.append((lang, rank, phrase.decode(), -a, left, right, n, -score))
    return sorted(found)


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Made-up texts of few words, so that phrases repeat; some odd ones."""
    draw = random.Random(8)
    words = ["New", "york", "is", "a", "big", "cité", "日本", " x", "a.b", "of", "the", "THE", "new york is a", "The big 日本 of", "a cité of the big"]
    gaps = [" ", " ", " ", " ", "\t", "  ", ", ", ".\n", " ?", "\r"]
    texts = ["".join(draw.choice(words) + draw.choice(gaps) for _ in range(draw.randrange(60))) for _ in range(500)]
    return [(t, draw.choice(["en", "en", "en", "fr", None])) for t in texts] + [(None, "en"), ("", None), (" . ", "de"), ("alone", "xx")]


@pytest.mark.parametrize("trie_phrases", [phrases.TRIE_PHRASES, 7])
def test_phrases_equal_a_plain_count(spark, rows, trie_phrases):
    table = spark.createDataFrame([(i, *row, "p", 1) for i, row in enumerate(rows)], SCHEMA).repartition(3)
    found = phrases.mine_phrases(table, least_count=20, reported=200, trie_phrases=trie_phrases).collect()
    expected = plain_phrases(rows, 20, 200)
    assert len({len(r[2].split()) for r in expected}) > 2
    assert sorted(map(tuple, found)) == expected


def test_no_words(spark):
    table = spark.createDataFrame([(1, None, "en", "p", 1), (2, " ", None, "p", 1)], SCHEMA)
    assert phrases.mine_phrases(table).count() == phrases.mine_phrases(table.where("false")).count() == 0


def test_trie_ends_only_in_its_phrases():
    draw = np.random.default_rng(5)
    known = np.unique(draw.zipf(1.3, (4000, 3)).clip(max=300), axis=0)
    trie = phrases.DoubleArrayTrie(known)
    asked = np.concatenate([known, draw.integers(0, 302, (4000, 3)), known[:, ::-1]])
    nodes = np.zeros(len(asked), np.int64)
    for symbols in asked.T:
        nodes = trie.step(nodes, symbols)
    among = set(map(tuple, known.tolist()))
    assert [node >= 0 for node in nodes] == [row in among for row in map(tuple, asked.tolist())]
    assert (nodes[: len(known)] == trie.ends).all() and len(set(trie.ends.tolist())) == len(known)


def test_trie_looks_at_few_places_for_each_node(monkeypatch):
    looked = []
    arange = np.arange
    monkeypatch.setattr(phrases.np, "arange", lambda start, stop: looked.append(stop - start) or arange(start, stop))
    for size in (20_000, 80_000):
        draw = np.random.default_rng(6)
        looked.append(0)
        before = sum(looked)
        trie = phrases.DoubleArrayTrie(np.unique(draw.zipf(1.2, (size, 2)) % (size // 4) + 1, axis=0))
        assert sum(looked) - before < 20 * size
        assert len(trie.check) < 3 * size


def test_many_phrases_do_not_lead_to_more_readings(spark, monkeypatch):
    readings = []
    texts = phrases._texts
    monkeypatch.setattr(phrases, "_texts", lambda docs: readings.append(1) or texts(docs))
    table = spark.createDataFrame([(i, f"a b c d e f g {i % 4} h", "en", "p", 1) for i in range(40)], SCHEMA)
    found, _ = phrases.frequent_phrases(table, least_count=10, trie_phrases=2)
    assert found.where("words = 5").count() == 3 + 4 * 2
    # Once for the words, once for each longer length, and once for the phrases that are left.
    assert len(readings) == 6
