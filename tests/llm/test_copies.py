"""Exact duplicates against grouping by the text itself."""

from __future__ import annotations

import hashlib
import random
import re

from towerlens.llm import copies

SCHEMA = "doc_id long, text string, row string, first string"


def plain_groups(rows: list[tuple]) -> list[tuple]:
    groups: dict[str, list] = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    found = []
    for text, members in groups.items():
        _, missing, keep_id = min(members)
        digest = hashlib.sha256(text.encode()).hexdigest()
        found += [(None if m[1] else m[2], None if missing else keep_id, len(members), digest) for m in members]
    return sorted(found, key=str)


def made_up_rows() -> list[tuple]:
    draw = random.Random(3)
    texts = ["".join(draw.choices("ab \n", k=draw.randrange(9))) for _ in range(400)]
    texts += [None, "", " \t\r\v\f", "a b", "ab ", "é😀", "é 😀", "x" * 300_000, "x" * 299_999 + " x", "x" * 299_999 + "y"]
    rows = list(enumerate(texts))
    draw.shuffle(rows)
    return rows + [(None, "ab"), (None, "nobody has this"), rows[0], rows[0]]


def test_groups_equal_plain_grouping(spark):
    rows = made_up_rows()
    table = spark.createDataFrame([(*r, "r", "f") for r in rows], SCHEMA).repartition(5)
    for held in (copies.TRIE_BYTES, 3000):  # the second makes every trie hand on subtrees
        found = copies.exact_copies(table, trie_bytes=held).collect()
        assert sorted(((r["doc_id"], r["keep_id"], r["group_size"], r["text_sha256"]) for r in found), key=str) == plain_groups(rows)
        kept = [r for r in found if r["kept"]]
        assert len(kept) == len({r["text_sha256"] for r in found}) and all(r["doc_id"] == r["keep_id"] for r in kept)


def test_rows_that_stay_keep_their_columns(spark):
    table = spark.createDataFrame([(2, "a b", "r2", "x"), (1, "ab", "r1", "y"), (3, "ab ", "r3", "z"), (4, None, None, None)], SCHEMA)
    kept = copies.drop_exact_copies(table)
    assert kept.columns == table.columns
    assert sorted(map(tuple, kept.collect())) == [(2, "a b", "r2", "x"), (4, None, None, None)]
    assert copies.exact_copies(table.where("false")).count() == copies.drop_exact_copies(table.where("false")).count() == 0


def test_trie_hands_out_every_text_once():
    draw = random.Random(4)
    texts = {bytes(draw.choices(b"ab", k=draw.randrange(1, 12))) for _ in range(900)} | {b"a" * n for n in range(1, 3000)}
    trie = copies.RadixTrie()
    for text in texts:
        assert trie.find(text).owner is None
        trie.find(text).owner = text
    assert all(trie.find(text).owner == text for text in texts)
    part = list(trie.take_subtree())
    found = part + list(trie.take_all())
    assert sorted(t for t, _ in found) == sorted(texts) and all(t == o for t, o in found) and len({t[:1] for t, _ in part}) == 1
