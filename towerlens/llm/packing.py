"""Packing tokenised documents into fixed-length training sequences.

Method: pattern packing by non-negative least squares (Krell et al., 2021). A
pattern is a multiset of one to three piece lengths that exactly fills a
sequence. How often each pattern is used follows from fitting the pattern
lengths to the histogram of all piece lengths; the counts are rounded down and
what is left over is packed greedily, length by length. Only the histogram (one
count per length) reaches the driver. Each piece then finds its place from its
rank among the pieces of its length, so no task needs all pieces together.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows, whole_texts
from towerlens.llm.tokens import text_encoder
from towerlens.sources.sinks import cut_lineage

END_OF_DOCUMENT = 2
SEQUENCE_TOKENS = 1024

# Pieces ranked together in one window group; longer runs of a length are split over several groups.
RANKED_TOGETHER = 50_000

# Steps of the least-squares fit; leftovers of an unfinished fit are packed greedily.
FIT_STEPS = 300


def token_pieces(
    docs: DataFrame,
    tokenizer_dir: str,
    max_tokens: int = SEQUENCE_TOKENS,
    end_id: int = END_OF_DOCUMENT,
    with_ids: bool = True,
) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``max_tokens``.

    Takes ``doc_id`` and ``text`` (other columns are ignored) and returns
    ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``token_ids``.
    Each document ends with ``end_id``. Only documents that exceed a sequence are
    cut: all pieces are full but the first, which takes the remainder. A null
    text counts as empty and gives one piece that holds only ``end_id``.
    """
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", token_ids array<int>" * with_ids

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = text_encoder(tokenizer_dir)
        for doc_id, text in rows:
            ids = encoder.encode(text)
            ids.append(end_id)
            raw = np.frombuffer(ids, dtype="<u4")
            cuts = [0, *range(len(raw) % max_tokens or max_tokens, len(raw) + 1, max_tokens)]
            for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                row = doc_id, piece, a, b - a, zlib.crc32(raw[a:b].tobytes())
                yield (*row, raw[a:b].astype(np.int32)) if with_ids else row

    return map_rows(whole_texts(docs), encode, schema)


def filling_patterns(max_tokens: int) -> np.ndarray:
    """Every multiset of one to three lengths that adds up to ``max_tokens``, padded with zeros."""
    found = [(max_tokens, 0, 0)]
    found += [(max_tokens - a, a, 0) for a in range(1, max_tokens // 2 + 1)]
    for a in range(1, max_tokens // 3 + 1):
        found += [(max_tokens - a - b, b, a) for b in range(a, (max_tokens - a) // 2 + 1)]
    return np.array(found, dtype=np.int64)


def fit_repeats(patterns: np.ndarray, histogram: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Non-negative least-squares repeat counts of the patterns (accelerated projected gradient).

    ``histogram[n]`` counts the pieces of length n; index 0 is padding.
    """
    size = len(histogram)

    def lengths_used(repeats: np.ndarray) -> np.ndarray:
        used = sum(np.bincount(patterns[:, k], weights=repeats, minlength=size) for k in range(patterns.shape[1]))
        used[0] = 0
        return used

    def per_pattern(values: np.ndarray) -> np.ndarray:
        return values[patterns].sum(axis=1)

    # The largest eigenvalue of the normal matrix bounds the step.
    probe = np.ones(len(patterns))
    for _ in range(12):
        image = per_pattern(lengths_used(probe))
        bound = float(np.linalg.norm(image) / np.linalg.norm(probe))
        probe = image / np.linalg.norm(image)
    step = 1 / (1.05 * bound)

    repeats = np.zeros(len(patterns))
    ahead, pace = repeats, 1.0
    for _ in range(steps):
        miss = lengths_used(ahead) - histogram
        miss[0] = 0
        moved = np.maximum(0, ahead - step * per_pattern(miss))
        next_pace = (1 + (1 + 4 * pace * pace) ** 0.5) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - repeats)
        repeats, pace = moved, next_pace
    return repeats


def plan_sequences(counts: dict[int, int], max_tokens: int = SEQUENCE_TOKENS) -> list[tuple[tuple[int, ...], int]]:
    """Patterns of lengths and how many sequences use each; every counted piece is used exactly once."""
    left = np.zeros(max_tokens + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan: list[tuple[tuple[int, ...], int]] = []

    def use(pattern: tuple[int, ...], repeats: int) -> int:
        repeats = min([repeats, *(int(left[n]) // pattern.count(n) for n in set(pattern))])
        if repeats > 0:
            for n in pattern:
                left[n] -= repeats
            plan.append((pattern, repeats))
        return repeats

    use((max_tokens,), int(left[max_tokens]))
    if left.sum() > 0:
        patterns = filling_patterns(max_tokens)
        patterns = patterns[((left[patterns] > 0) | (patterns == 0)).all(axis=1)]
        if len(patterns):
            repeats = np.floor(fit_repeats(patterns, left.astype(float)) + 1e-9).astype(np.int64)
            order = np.argsort(-repeats, kind="stable")
            for row, count in zip(patterns[order[: int((repeats > 0).sum())]].tolist(), repeats[order].tolist()):
                use(tuple(n for n in row if n), count)

    # Leftovers, longest first, each into the open sequence that it fills best; equal sequences are filled together.
    unfilled: list[list[tuple[tuple[int, ...], int]]] = [[] for _ in range(max_tokens + 1)]
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            room = next((r for r in range(length, max_tokens) if unfilled[r]), max_tokens)
            pattern, repeats = unfilled[room].pop() if room < max_tokens else ((), count)
            fits = min(room // length, count)
            filled = min(repeats, count // fits)
            unfilled[room - fits * length].append((pattern + (length,) * fits, filled))
            if room < max_tokens and repeats > filled:
                unfilled[room].append((pattern, repeats - filled))
            count -= fits * filled
    plan += [group for groups in unfilled for group in groups]
    return plan


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """For every place of every pattern: its length, the first rank it serves, the sequence of that rank, its offset."""
    rank_of: dict[int, int] = {}
    rows, sequence = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            rank = rank_of.get(length, 0)
            rows.append((length, rank, sequence, offset))
            rank_of[length] = rank + repeats
            offset += length
        sequence += repeats
    rows.sort()
    return tuple(np.array(rows, dtype=np.int64).reshape(-1, 4).T)


def place_pieces(pieces: DataFrame, max_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign every piece a ``sequence_id`` and a gapless ``offset`` in that sequence.

    ``pieces`` needs ``doc_id, piece, length`` with lengths of 1 to
    ``max_tokens`` and must be stored (a table or a checkpoint), since it is read
    twice; all its columns are kept. Equal rows get places of their own. An
    empty table gives an empty result.
    """
    counts = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    lengths, ranks, sequences, offsets = _slots(plan_sequences(counts, max_tokens))
    span = max([1, *counts.values()]) + 1
    slot_keys = lengths * span + ranks

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        slot = np.searchsorted(slot_keys, length.to_numpy() * span + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequences[slot] + rank.to_numpy() - ranks[slot], "offset": offsets[slot]})

    # The rank of a piece within its length: its row number in one of several even groups, plus all groups before.
    groups = max(1, -(-max([0, *counts.values()]) // RANKED_TOGETHER))
    grouped = pieces.withColumn("_group", F.pmod(F.xxhash64("doc_id", "piece", "start"), F.lit(groups)))
    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (
        grouped.groupBy("length", "_group")
        .agg(F.count("*").alias("_n"))
        .select("length", "_group", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    )
    order = Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")
    return (
        grouped.withColumn("_row", F.row_number().over(order) - 1)
        .join(earlier, ["length", "_group"])
        .withColumn("_place", place("length", F.col("_row") + F.col("_before")))
        .select(*pieces.columns, "_place.sequence_id", "_place.offset")
    )


def pack_documents(
    docs: DataFrame, tokenizer_dir: str, max_tokens: int = SEQUENCE_TOKENS, with_ids: bool = True
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``max_tokens`` tokens as the method finds.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32``,
    ``token_ids`` if asked, ``sequence_id`` and ``offset``. Concatenating the
    pieces of a sequence by offset gives its tokens.
    """
    return place_pieces(cut_lineage(token_pieces(docs, tokenizer_dir, max_tokens, with_ids=with_ids)), max_tokens)
