"""Exact duplicates: documents whose texts are equal but for white space.

Method: Patricia-trie owners. Texts are inserted as full byte strings into radix
tries, whose terminal nodes hold the owner of the text, the row that stays. Each task
first builds a trie of its own documents, so a text that fills the corpus leaves
it once per task. The distinct texts are then dealt by length and content hash,
and a second trie per partition merges their owners. A trie that outgrows its memory
hands on its largest subtree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows
from towerlens.sources.sinks import cut_lineage

# Characters that don't count when texts are compared.
BLANKS = b" \t\n\v\f\r"

# Bytes of text that a trie holds before it hands on a subtree, and what a node costs besides its text.
TRIE_BYTES = 64_000_000
_NODE_BYTES = 400


class _Node:
    __slots__ = ("label", "children", "owner")

    def __init__(self, label: bytes):
        self.label, self.children, self.owner = label, {}, None


def _shared(a: bytes, b: bytes, start: int) -> int:
    """How many bytes ``a`` shares with ``b`` from ``start`` on, by halving."""
    low, high = 0, min(len(a), len(b) - start)
    while low < high:
        half = (low + high + 1) // 2
        if a[low:half] == b[start + low : start + half]:
            low = half
        else:
            high = half - 1
    return low


class RadixTrie:
    """Byte strings stored with shared beginnings; every string ends in a node that can hold an owner."""

    def __init__(self):
        self.root = _Node(b"")
        self.held: dict[int, int] = {}  # bytes below each child of the root

    def __len__(self) -> int:
        return sum(self.held.values())

    def find(self, text: bytes) -> _Node:
        """The node that ends ``text``; it is added where the text is new."""
        node, done = self.root, 0
        while done < len(text):
            child = node.children.get(text[done])
            if child is None:
                child = node.children[text[done]] = _Node(text[done:])
                self.held[text[0]] = self.held.get(text[0], 0) + len(child.label) + _NODE_BYTES
                return child
            if not text.startswith(child.label, done):
                shared = _shared(child.label, text, done)
                upper = node.children[text[done]] = _Node(child.label[:shared])
                child.label = child.label[shared:]
                upper.children[child.label[0]] = child
                self.held[text[0]] += _NODE_BYTES
                child = upper
            node, done = child, done + len(child.label)
        return node

    def take_subtree(self) -> Iterator[tuple[bytes, object]]:
        """Remove the root's largest subtree and give out its texts with their owners."""
        first = max(self.held, key=self.held.get)
        del self.held[first]
        yield from self._owned(self.root.children.pop(first))

    def take_all(self) -> Iterator[tuple[bytes, object]]:
        """Give out all texts with their owners and leave the trie empty."""
        root, self.root, self.held = self.root, _Node(b""), {}
        yield from self._owned(root)

    @staticmethod
    def _owned(top: _Node) -> Iterator[tuple[bytes, object]]:
        path = [(top, b"")]
        while path:
            node, before = path.pop()
            text = before + node.label
            if node.owner is not None:
                yield text, node.owner
            path += [(child, text) for child in node.children.values()]


def _owner(first: tuple | None, other: tuple) -> tuple:
    """Of two claims ``(n_chars, doc_id, row)`` the longer original, then the smaller id; missing ids come last."""
    if first is None:
        return other
    return min(first, other, key=lambda claim: (-claim[0], claim[1] is None, claim[1] or 0, claim[2]))


def _local_groups(rows: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    """Every document with the row that first brought its text, then every distinct text with its owner."""
    trie = RadixTrie()

    def texts(owned: Iterator[tuple]) -> Iterator[tuple]:
        return ((first, *owner, size, text) for text, (first, owner, size) in owned)

    for row, doc_id, n_chars, text in rows:
        node = trie.find(text.translate(None, BLANKS))
        first, owner, size = node.owner or (row, None, 0)
        node.owner = first, _owner(owner, (n_chars, doc_id, row)), size + 1
        yield first, n_chars, doc_id, row, None, None
        while len(trie) > trie_bytes:
            yield from texts(trie.take_subtree())
    yield from texts(trie.take_all())


def _merged_groups(rows: Iterator[tuple], trie_bytes: int) -> Iterator[tuple]:
    """Owner, size and digest of every distinct text, for each task that handed it on.

    Rows arrive by length and hash, so a text is complete once the next hash begins.
    """
    trie = RadixTrie()

    def groups(owned: Iterator[tuple]) -> Iterator[tuple]:
        for text, (firsts, (_, keep_id, keep_row), size) in owned:
            digest = hashlib.sha256(text).digest()
            yield from ((first, keep_id, keep_row, size, digest) for first in firsts)

    for _, same in groupby(rows, key=lambda row: row[:2]):
        for _, _, first, n_chars, doc_id, row, size, text in same:
            node = trie.find(text)
            firsts, owner, total = node.owner or ([], None, 0)
            firsts.append(first)
            node.owner = firsts, _owner(owner, (n_chars, doc_id, row)), total + size
        while len(trie) > trie_bytes:
            yield from groups(trie.take_subtree())
    yield from groups(trie.take_all())


def _resolved(texts: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``row, doc_id, keep_id, group_size, kept, text_sha256`` for ``row, doc_id, n_chars, text`` (as bytes)."""
    found = "first long, n_chars long, doc_id long, row long, size long, text binary"
    found = cut_lineage(map_rows(texts, partial(_local_groups, trie_bytes=trie_bytes), found, rows_per_batch=200))
    key = F.length("text").alias("length"), F.xxhash64("text").alias("hash")
    dealt = found.where("text IS NOT NULL").select(*key, *found.columns)
    dealt = dealt.repartition("length", "hash").sortWithinPartitions("length", "hash")
    merged = "first long, keep_id long, keep_row long, group_size long, digest binary"
    groups = map_rows(dealt, partial(_merged_groups, trie_bytes=trie_bytes), merged)
    return (
        found.where("text IS NULL")
        .select("first", "doc_id", "row")
        .join(groups, "first")
        .select(
            *("row", "doc_id", "keep_id", "group_size"),
            (F.col("row") == F.col("keep_row")).alias("kept"),
            F.lower(F.hex("digest")).alias("text_sha256"),
        )
    )


def _whole_texts(docs: DataFrame, row: str = "monotonically_increasing_id()", inside: str = "") -> DataFrame:
    text = F.coalesce(F.col(f"{inside}text"), F.lit(""))
    doc_id = F.col(f"{inside}doc_id").cast("long").alias("doc_id")
    return docs.select(
        F.expr(row).alias("row"), doc_id, F.length(text).cast("long").alias("n_chars"), text.cast("binary").alias("text")
    )


def exact_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` per document.

    Texts are equal if they are identical without their white space; a null text
    counts as empty. Of equal texts the one with most characters stays, then the
    one with the smallest ``doc_id``, whose id is ``keep_id``. Rows that share a
    ``doc_id`` each get a row, and exactly one row of a group is ``kept``. Rows without
    a ``doc_id`` come last. ``text_sha256`` is the digest of the text without white space.
    """
    return _resolved(_whole_texts(docs), trie_bytes).drop("row")


def drop_exact_copies(docs: DataFrame) -> DataFrame:
    """The row that stays of every group of equal texts, with all its columns."""
    numbered = cut_lineage(docs.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("doc")))
    kept = _resolved(_whole_texts(numbered, "row", "doc.")).where("kept").select("row")
    return numbered.join(kept, "row").select("doc.*")
