"""Similarity-preserving fingerprints of documents.

Method: context-triggered piecewise hashing (Kornblum, 2006). A rolling hash over
the last eight bytes ends a chunk wherever its low bits are all set, so chunk
borders depend on the nearby text alone and an edit disturbs only the chunks
that it touches. A fingerprint lists one short hash per chunk at two block
sizes, ``size:chunks:chunks at twice the size``. Two fingerprints are compared
by the insertions and deletions between chunk lists of the same block size.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows, whole_texts

SMALLEST_BLOCK = 4
CHUNKS_AIMED_AT = 64
# Base64 characters that stand for one chunk (24 bits of its hash).
CHUNK_CHARS = 4

_POWERS = [np.uint32(pow(0x01000193, n, 1 << 32)) for n in (1, 2, 4)]
_SPREAD = np.uint32(0x9E3779B1)

FINGERPRINT_SCHEMA = "doc_id long, n_chars long, fingerprint string"
EDIT_SCHEMA = (
    "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def _rolling(data: np.ndarray) -> np.ndarray:
    """Hash of the (up to) eight bytes that end at each position."""
    value = data.astype(np.uint32) + np.uint32(1)
    for width, power in zip((1, 2, 4), _POWERS):
        longer = value.copy()
        longer[width:] += value[:-width] * power
        value = longer
    value ^= value >> np.uint32(15)
    value *= _SPREAD
    value ^= value >> np.uint32(13)
    return value


def fingerprint(text: str) -> str:
    """Fingerprint of a whole text; equal texts have equal fingerprints, an empty text has no chunks."""
    data = np.frombuffer(text.encode("utf-8"), dtype=np.uint8)
    block = SMALLEST_BLOCK
    while block * CHUNKS_AIMED_AT < len(data):
        block *= 2
    if not len(data):
        return f"{block}::"
    rolled = _rolling(data)
    ends = np.flatnonzero((rolled & np.uint32(block - 1)) == block - 1)
    lists = []
    for size in (block, 2 * block):
        ends = ends[(rolled[ends] & np.uint32(size - 1)) == size - 1]
        starts = np.concatenate(([0], ends + 1))
        starts = starts[starts < len(data)]
        chunks = np.add.reduceat(rolled, starts, dtype=np.uint32)
        chunks = (chunks ^ (chunks >> np.uint32(16))) * _SPREAD
        lists.append(base64.b64encode(chunks.astype("<u4").view(np.uint8).reshape(-1, 4)[:, 1:].tobytes()).decode())
    return f"{block}:{lists[0]}:{lists[1]}"


def _shared(left: str, right: str) -> float:
    """1 minus the insertions and deletions between two chunk lists, relative to their total length."""
    a = [left[i : i + CHUNK_CHARS] for i in range(0, len(left), CHUNK_CHARS)]
    b = [right[i : i + CHUNK_CHARS] for i in range(0, len(right), CHUNK_CHARS)]
    if not a and not b:
        return 1.0
    places: dict[str, int] = {}
    for i, chunk in enumerate(a):
        places[chunk] = places.get(chunk, 0) | 1 << i
    # Longest common subsequence, one machine-integer step per chunk (Hyyro, 2004); zeros mark matches.
    row = everywhere = (1 << len(a)) - 1
    for chunk in b:
        if match := row & places.get(chunk, 0):
            row = (row + match | row - match) & everywhere
    return 2 * (len(a) - row.bit_count()) / (len(a) + len(b))


def likeness(left: str, right: str) -> float:
    """Likeness of two fingerprints, 0 to 1; 0 where their block sizes differ by more than a factor of two."""
    if left == right:
        return 1.0
    small, large = sorted((left.split(":"), right.split(":")), key=lambda parts: int(parts[0]))
    if small[0] == large[0]:
        return max(_shared(small[1], large[1]), _shared(small[2], large[2]))
    return _shared(small[2], large[1]) if 2 * int(small[0]) == int(large[0]) else 0.0


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, n_chars, fingerprint`` of every document; a null text counts as empty."""

    def compute(rows: Iterator[tuple]) -> Iterator[tuple]:
        return ((doc_id, len(text), fingerprint(text)) for doc_id, text in rows)

    return map_rows(whole_texts(docs), compute, FINGERPRINT_SCHEMA)


def fingerprint_half_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints tell a half-rewritten text from an unrelated one, per document.

    The edited text of a document replaces its last floor(n/2) code points by the
    first as many (or all) of the next document by ascending ``doc_id``; the
    last document is followed by the first. ``near_edited`` is the likeness to
    the edited text, ``near_next`` to the next document.

    Null texts count as empty. Rows without ``doc_id`` come last; rows that share
    an id are ordered by text. An empty table gives an empty result.

    Documents are dealt out in ranges of ``doc_id``, and the first document of each
    range also goes to the range before it, so every text travels once.
    """
    docs = whole_texts(docs)
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fractions = [i / parts for i in range(1, parts)] or [0.5]
    cut_points = F.percentile_approx("doc_id", fractions, 100 * parts)
    edge = docs.agg(F.min("doc_id").alias("first"), cut_points.alias("cuts")).first()
    cuts = sorted({c for c in edge["cuts"] or [] if c > edge["first"]})
    last = len(cuts)

    starts = F.array(*map(F.lit, cuts)).cast("array<long>")
    own = F.when(F.col("doc_id").isNull(), last).otherwise(F.size(F.filter(starts, lambda c: c <= F.col("doc_id"))))
    before = F.when(F.col("doc_id").eqNullSafe(F.lit(edge["first"])), last).when(F.array_contains(starts, F.col("doc_id")), own - 1)
    places = F.array_compact(
        F.array(
            F.struct(own.alias("range"), F.lit(False).alias("follows")),
            F.when(before.isNotNull(), F.struct(before.alias("range"), F.lit(True).alias("follows"))),
        )
    )
    dealt = (
        docs.select("doc_id", "text", F.explode(places).alias("place"))
        .select("doc_id", "text", "place.range", "place.follows")
        .repartitionById(last + 1, F.col("range").cast("int"))
        .sortWithinPartitions("range", "follows", F.col("doc_id").asc_nulls_last(), "text")
    )

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        held = None
        for doc_id, text, part, follows in rows:
            if held is None and follows:
                continue
            mark = fingerprint(text)
            if held is not None and held[3] == part:
                held_id, held_text, held_mark, _ = held
                half = len(held_text) // 2
                edited = held_text[: len(held_text) - half] + text[:half]
                edited_mark = fingerprint(edited)
                digest = hashlib.sha256(edited.encode("utf-8")).hexdigest()
                near = likeness(held_mark, edited_mark), likeness(held_mark, mark)
                yield held_id, len(held_text), digest, held_mark, edited_mark, *near
            held = None if follows else (doc_id, text, mark, part)

    return map_rows(dealt, compare, EDIT_SCHEMA)
