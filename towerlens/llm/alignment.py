"""Which tokens of two tokenizers cover the same text.

Method: the cumulative byte ends of both token lists are keys of two dictionaries.
The keys that both have, in order, are looked up among the ends and slice the lists
into groups that cover the same bytes, and every group is expanded into links
between tokens that overlap. How often two ids are linked is counted over the
whole corpus; a block of documents then only needs the counts of its own pairs,
so no task or driver holds the pairs of the corpus.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.pieces import MODEL_FILE, SPACE
from towerlens.llm.rows import map_rows, whole_texts
from towerlens.llm.tokens import text_encoder
from towerlens.sources.sinks import cut_lineage

# Tokens whose ends are compared at a time; this bounds the dictionaries of a long text.
WINDOW = 200_000
# Links after which a block of documents is complete; a longer document is a block of its own.
BLOCK_LINKS = 1_000_000


def common_cuts(a_ends: np.ndarray, b_ends: np.ndarray, window: int = WINDOW) -> tuple[np.ndarray, np.ndarray]:
    """For every group the number of tokens up to its end, in both lists.

    The ends are cumulative and strictly increasing, and both lists end at the same byte.
    """
    a_cuts, b_cuts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    a_done, b_done, width = 0, 0, window
    while a_done < len(a_ends):
        a_part = a_ends[a_done : a_done + width]
        b_part = b_ends[b_done : np.searchsorted(b_ends, a_part[-1], side="right")]
        # Dictionaries keep their order, so the common ends come out sorted.
        a_keys, b_keys = dict.fromkeys(a_part.tolist()), dict.fromkeys(b_part.tolist())
        common = np.fromiter(filter(b_keys.__contains__, a_keys), np.int64)
        if not len(common):
            width *= 2
            continue
        a_cuts.append(a_done + 1 + np.searchsorted(a_part, common))
        b_cuts.append(b_done + 1 + np.searchsorted(b_part, common))
        a_done, b_done, width = int(a_cuts[-1][-1]), int(b_cuts[-1][-1]), window
    return np.concatenate(a_cuts), np.concatenate(b_cuts)


def linked_tokens(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the tokens of every link, in both lists, in the order of the text.

    Within a group each stretch between two neighbouring ends belongs to one token
    of either side, and two tokens that overlap share exactly one stretch.
    """
    size = int(a_ends[-1]) + 1 if len(a_ends) else 0
    at_a, at_b = np.zeros(size, bool), np.zeros(size, bool)
    at_a[a_ends], at_b[b_ends] = True, True
    ends = np.flatnonzero(at_a | at_b)
    return np.cumsum(at_a[ends]) - at_a[ends], np.cumsum(at_b[ends]) - at_b[ends]


class TokenAligner:
    """Encodes texts with both tokenizers; texts that the pieces can't give back have no tokens."""

    def __init__(self, tokenizer_dir: str):
        import sentencepiece

        self._text = text_encoder(tokenizer_dir)
        self._pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizer_dir, MODEL_FILE))
        size = self._pieces.get_piece_size()
        names = map(self._pieces.id_to_piece, range(size))
        # Arrays of bytes objects, from which the ones of a whole text are taken at once.
        self._piece_bytes = np.array(
            [bytes([int(name[3:5], 16)]) if self._pieces.is_byte(i) else name.replace(SPACE, " ").encode() for i, name in enumerate(names)],
            object,
        )
        self._a_lengths = np.array([len(self._text.bytes.get(i, b"")) for i in range(max(self._text.bytes) + 1)])
        self._b_lengths = np.array([len(self._piece_bytes[i]) for i in range(size)])
        # Every id as text with the sign that may follow it.
        self._ids = max(len(self._a_lengths), size)
        self._signs = np.array([b"%d%c" % (i, sign) for sign in b",|;" for i in range(self._ids)], object)

    def tokens(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids and cumulative byte ends of both tokenizers for a space and the text."""
        b = np.array(self._pieces.encode(text, num_threads=1) if text else [], np.int64)
        # Tokens of bytes always give the text back, pieces may not.
        whole = len(b) and b"".join(self._piece_bytes[b].tolist()) == (" " + text).encode()
        a = np.array(self._text.encode_plain(" " + text) if whole else array("I"), np.int64)
        b = b if whole else b[:0]
        return a, b, np.cumsum(self._a_lengths[a]), np.cumsum(self._b_lengths[b])

    def written(self, a: np.ndarray, b: np.ndarray, a_cuts: np.ndarray, b_cuts: np.ndarray) -> bytes:
        """The groups as ``a1,a2|b1;a3|b2``."""
        signs = np.zeros(len(a) + len(b), np.int64)
        group = np.repeat(np.arange(len(a_cuts)), np.diff(a_cuts, prepend=0))
        a_places = np.arange(len(a)) + np.append(0, b_cuts)[group]
        group = np.repeat(np.arange(len(b_cuts)), np.diff(b_cuts, prepend=0))
        b_places = np.arange(len(b)) + a_cuts[group]
        signs[a_places], signs[b_places] = a, b
        signs[a_places[a_cuts - 1]] += self._ids
        signs[b_places[b_cuts - 1]] += 2 * self._ids
        return b"".join(self._signs[signs].tolist())[:-1]


@lru_cache(maxsize=2)
def token_aligner(tokenizer_dir: str) -> TokenAligner:
    """The aligner of this process; worker processes keep it between tasks."""
    return TokenAligner(tokenizer_dir)


def token_groups(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, groups`` per document: ids of both tokenizers that cover the same bytes, in order.

    Null and empty texts, and texts that a tokenizer can't give back, have no groups.
    """

    def align(rows: Iterator[tuple]) -> Iterator[tuple]:
        aligner = token_aligner(tokenizer_dir)
        for doc_id, text in rows:
            a, b, a_ends, b_ends = aligner.tokens(text)
            a_cuts, b_cuts = (cuts.tolist() for cuts in common_cuts(a_ends, b_ends))
            a, b = a.tolist(), b.tolist()
            slices = zip([0, *a_cuts], a_cuts, [0, *b_cuts], b_cuts)
            yield doc_id, [{"a": a[i:j], "b": b[k:m]} for i, j, k, m in slices]

    return map_rows(whole_texts(docs), align, "doc_id long, groups array<struct<a:array<int>,b:array<int>>>", rows_per_batch=100)


_LINKED = (
    "block long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, links binary, "
    "pairs array<long>, counts array<long>"
)


def _place_type(pairs: int) -> type:
    """The smallest integers that count the pairs of a block."""
    return np.uint16 if pairs <= 2**16 else np.uint32


def _linked_blocks(docs: DataFrame, tokenizer_dir: str, block_links: int) -> DataFrame:
    """Every document with its links, written as places in its block's list of pairs, and these lists with counts."""

    def link(rows: Iterator[tuple]) -> Iterator[tuple]:
        aligner = token_aligner(tokenizer_dir)
        block, found, linked, held = None, [], [], 0

        def closed() -> Iterator[tuple]:
            pairs, places, counts = np.unique(np.concatenate(linked), return_inverse=True, return_counts=True)
            yield (block, *[None] * 6, pairs, counts)
            places, start = places.astype(_place_type(len(pairs))), 0
            for document, links in zip(found, linked):
                yield (block, *document, places[start : start + len(links)].tobytes(), None, None)
                start += len(links)

        for row, doc_id, text in rows:
            block = row if block is None else block
            a, b, a_ends, b_ends = aligner.tokens(text)
            a_cuts, b_cuts = common_cuts(a_ends, b_ends)
            digest = hashlib.sha256(aligner.written(a, b, a_cuts, b_cuts)).hexdigest() if len(a) else ""
            a_linked, b_linked = linked_tokens(a_ends, b_ends)
            found.append((doc_id, len(a), len(b), len(a_cuts), digest))
            linked.append(a[a_linked] << 32 | b[b_linked])
            held += len(a_linked)
            if held >= block_links:
                yield from closed()
                block, found, linked, held = None, [], [], 0
        if found:
            yield from closed()

    texts = whole_texts(docs).select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return map_rows(texts, link, _LINKED, rows_per_batch=100)


def align_documents(docs: DataFrame, tokenizer_dir: str, block_links: int = BLOCK_LINKS) -> DataFrame:
    """How the tokens of two tokenizers meet in every document, and how usual its links are.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.
    Two tokens are linked where they share bytes. The count of a link is how often
    its two ids are linked in the whole corpus; ``count_sum`` adds the counts up, and
    ``n_best`` counts the links that no other partner of the second id exceeds.
    Null and empty texts, and texts that a tokenizer can't give back, have zeros and
    no digest. Rows that share a ``doc_id`` each get a row. ``block_links`` bounds
    the memory of a task, not the result.
    """
    stored = cut_lineage(_linked_blocks(docs, tokenizer_dir, block_links))
    pairs = stored.where("pairs IS NOT NULL").select("block", F.posexplode(F.arrays_zip("pairs", "counts")).alias("place", "p"))
    pairs = pairs.select("block", "place", F.col("p.pairs").alias("pair"), F.col("p.counts").alias("n"))
    totals = pairs.groupBy("pair").agg(F.sum("n").alias("total"))
    totals = totals.withColumn("b", F.col("pair").bitwiseAND(F.lit(2**32 - 1)))
    # One row per id of the second vocabulary, whatever the corpus.
    highest = F.broadcast(totals.groupBy("b").agg(F.max("total").alias("highest")))
    known = totals.join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))

    document = "doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "links"
    known = pairs.join(known, "pair").select("block", F.lit(0).alias("role"), "place", "total", "best")
    blocks = stored.where("pairs IS NULL").select("block", F.lit(1).alias("role"), *document)
    dealt = known.unionByName(blocks, allowMissingColumns=True).repartition("block").sortWithinPartitions("block", "role")

    def weigh(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, members in groupby(rows, key=itemgetter(0)):
            sides = groupby(members, key=itemgetter(1))
            totals, best = np.zeros(0, np.int64), np.zeros(0, bool)
            for role, side in sides:
                if role == 0:
                    places, counts, highest = zip(*((place, total, best) for _, _, place, total, best, *_ in side))
                    totals, best = np.zeros(len(places), np.int64), np.zeros(len(places), bool)
                    totals[list(places)], best[list(places)] = counts, highest
                    continue
                for *_, doc_id, n_a, n_b, n_groups, digest, links in side:
                    links = np.frombuffer(links, _place_type(len(totals)))
                    yield doc_id, n_a, n_b, n_groups, len(links), int(best[links].sum()), int(totals[links].sum()), digest

    schema = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
    return map_rows(dealt, weigh, schema)
