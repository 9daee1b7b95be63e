"""Near-duplicate documents by the overlap of their word shingles.

Method: SetSketch registers (Ertl, 2021). Each register keeps the smallest of
exponentially distributed hashes of a shingle set, rounded down on an
exponential scale, so sketches of parts can be merged and the share of equal
registers follows the Jaccard similarity. Groups of registers serve as bucket
keys; pairs that meet in a bucket are first judged by the joint likelihood of
their registers and then confirmed on the full shingle sets.

Equal shingle sets are one node from the start. Buckets never list all their
pairs: their members are compared with one centre first, and afterwards only
with members that the links found so far leave outside the bucket's largest
component. Pairs inside one component need no test, since a further link would
change nothing; every other pair is tested, so no connection is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby, islice

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.llm.graph import connected_components
from towerlens.llm.rows import map_rows, whole_texts
from towerlens.sources.sinks import cut_lineage

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 75

# 32 bands of four 16-bit registers: a pair at 0.75 is missed with a chance of 5 in a million.
BANDS = 32
REGISTERS = 4 * BANDS
SCALE_BASE = 1.001
SCALE_RATE = 30.0

# Likelihood-ratio statistic beyond which a pair counts as less similar than asked (five standard deviations).
RULED_OUT = 25.0

# Bucket members (or texts), and their shingles, that one comparison group holds at most, on average.
BLOCK = 2000
BLOCK_SHINGLES = 2_000_000

# Partners of one document that are compared in one group; each group holds a copy of that document's text.
PARTNERS = 100

_MIX = np.uint64(0x9E3779B97F4A7C15)
_BAND_MARKS = np.random.default_rng(11).integers(-(2**62), 2**62, BANDS)
_FACTORS = np.random.default_rng(7).integers(0, 2**31, (REGISTERS, 1)).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_set(text: str) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a text.

    Words are runs without ASCII white space, with A-Z lower-cased. A text with
    fewer words has its whole word sequence as one shingle, one without words none.
    """
    words = text.encode("utf-8").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    mixed = hashes[:count] + np.uint64(width)
    for k in range(1, width):
        mixed = mixed * _MIX + hashes[k : k + count]
    mixed ^= mixed >> np.uint64(29)
    mixed *= _MIX
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed)


def registers(shingles: np.ndarray) -> np.ndarray:
    """SetSketch of a non-empty shingle set: 16-bit registers; the sketch of a union is their maximum."""
    keys = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(REGISTERS, 2**32 - 1, np.uint32)
    for start in range(0, len(keys), 2048):
        np.minimum(least, (_FACTORS * keys[start : start + 2048]).min(axis=1), out=least)
    waits = -np.log1p(-(least + 0.5) / 2**32) / SCALE_RATE
    return np.clip(np.floor(1 - np.log(waits) / np.log(SCALE_BASE)), 0, 2**16 - 1).astype(np.uint16)


def may_be_similar(left: np.ndarray, right: np.ndarray, sizes_left: np.ndarray, sizes_right: np.ndarray) -> np.ndarray:
    """Which pairs of sketches (rows) the joint likelihood does not rule out at the asked similarity."""
    asked = SIMILARITY_PERCENT / 100
    above, below = (left > right).sum(axis=1), (left < right).sum(axis=1)
    equal = left.shape[1] - above - below
    share = sizes_left / (sizes_left + sizes_right)
    most = np.minimum(sizes_left, sizes_right) / np.maximum(sizes_left, sizes_right)

    def log_likelihood(similarity: np.ndarray) -> np.ndarray:
        # Chances that a register of the one set exceeds the other's, on the exponential scale.
        def exceeds(part: np.ndarray) -> np.ndarray:
            return -np.log1p(-part * (SCALE_BASE - 1) / SCALE_BASE) / np.log(SCALE_BASE)

        up = np.clip(exceeds(share - (1 - share) * similarity), 1e-9, 1)
        down = np.clip(exceeds((1 - share) - share * similarity), 1e-9, 1)
        return above * np.log(up) + below * np.log(down) + equal * np.log(np.clip(1 - up - down, 1e-9, 1))

    best = np.max([log_likelihood(most * k / 24) for k in range(1, 25)], axis=0)
    at_asked = np.max([log_likelihood(np.minimum(most, s)) for s in np.linspace(asked, 1, 8)], axis=0)
    return (most >= asked) & (2 * (best - at_asked) <= RULED_OUT)


def row_key(docs: DataFrame) -> Column:
    """Digest of a document row, equal only for repeated rows; finds the text of a sketched document again."""
    return F.unhex(F.md5(F.concat(F.coalesce(F.col("doc_id").cast("long").cast("string"), F.lit("")), F.lit(":"), F.col("text"))))


def sketch_documents(docs: DataFrame) -> DataFrame:
    """``doc_id, row_key, n_shingles, node, bands`` per document.

    ``node`` identifies the shingle set (null without words). ``bands`` holds
    the registers, four to a long, told apart by a constant per band.
    """
    schema = "doc_id long, row_key binary, n_shingles long, node binary, bands array<long>"

    def sketch(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, key in rows:
            shingles = shingle_set(text)
            if len(shingles):
                node = xxhash.xxh3_128_digest(shingles.tobytes())
                yield doc_id, key, len(shingles), node, registers(shingles).view(np.int64) ^ _BAND_MARKS
            else:
                yield doc_id, key, 0, None, None

    texts = whole_texts(docs)
    return map_rows(texts.withColumn("row_key", row_key(texts)), sketch, schema)


def _sketch(bands: list) -> np.ndarray:
    """Registers of one or several documents, from their band keys."""
    return (np.array(bands, np.int64).reshape(-1, BANDS) ^ _BAND_MARKS).view(np.uint16)


def _likely(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs of nodes ``(a, b)`` that their registers do not rule out."""

    def judge(rows: Iterator[tuple]) -> Iterator[tuple]:
        while block := list(islice(rows, BLOCK)):
            a, b, bands_a, bands_b, size_a, size_b = zip(*block)
            fit = may_be_similar(_sketch(bands_a), _sketch(bands_b), np.array(size_a), np.array(size_b))
            yield from ((a[i], b[i]) for i in np.flatnonzero(fit))

    one = nodes.select(F.col("node").alias("a"), F.col("bands").alias("bands_a"), F.col("n_shingles").alias("size_a"))
    two = nodes.select(F.col("node").alias("b"), F.col("bands").alias("bands_b"), F.col("n_shingles").alias("size_b"))
    both = pairs.join(one, "a").join(two, "b").select("a", "b", "bands_a", "bands_b", "size_a", "size_b")
    return map_rows(both, judge, "a binary, b binary")


def _confirmed(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Pairs whose full shingle sets overlap as asked.

    Partners of one node are compared in groups of about ``PARTNERS``, each with a copy of that node's text.
    """

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for (a, _), group in groupby(rows, key=lambda row: row[:2]):
            own = None
            for _, _, b, text in group:
                other = shingle_set(text)
                if b is None:
                    own = other
                    continue
                shared = len(np.intersect1d(own, other, assume_unique=True))
                if 100 * shared >= SIMILARITY_PERCENT * (len(own) + len(other) - shared):
                    yield a, b

    groups = pairs.groupBy("a").agg(F.ceil(F.count("*") / PARTNERS).alias("parts"))
    dealt = pairs.join(groups, "a").select("a", F.pmod(F.xxhash64("b"), "parts").alias("part"), "b")
    text_b = nodes.select(F.col("node").alias("b"), "text")
    text_a = nodes.select(F.col("node").alias("a"), "text")
    partners = dealt.join(text_b, "b").select("a", "part", "b", "text")
    heads = dealt.select("a", "part").distinct().join(text_a, "a").select("a", "part", F.lit(None).cast("binary"), "text")
    together = heads.union(partners).toDF("a", "part", "b", "text")
    ordered = together.repartition("a", "part").sortWithinPartitions("a", "part", F.col("b").asc_nulls_first())
    return map_rows(ordered, compare, "a binary, b binary")


def _overlapping(own: np.ndarray, known: np.ndarray, codes: list[np.ndarray]) -> np.ndarray:
    """Which of several shingle sets overlap with ``own`` as asked; ``codes`` are their positions in ``known``."""
    places = np.minimum(np.searchsorted(known, own), len(known) - 1)
    held = np.zeros(len(known), np.int64)
    held[places[known[places] == own]] = 1
    sizes = np.array([len(c) for c in codes])
    shared = np.add.reduceat(held[np.concatenate(codes)], np.cumsum(sizes) - sizes)
    return 100 * shared >= SIMILARITY_PERCENT * (len(own) + sizes - shared)


def _joining_links(pivots: list[tuple], others: list[tuple]) -> Iterator[tuple]:
    """Links ``(a, b)`` that join the components of two lists of ``(node, component, size, bands, text)``.

    Every pair across components is judged by its registers and, where they
    allow it, on the full shingle sets. A link found merges its components at
    once, so there are always fewer links than components.
    """
    names, components, sizes, bands, texts = zip(*others)
    sizes, sketches = np.array(sizes), _sketch(bands)
    ids = np.unique(np.array([p[1] for p in pivots] + list(components), dtype=object), return_inverse=True)[1]
    known, codes = None, []
    for i, (node, _, size, own_bands, text) in enumerate(pivots):
        theirs, sketch = ids[len(pivots) :], _sketch(own_bands)
        near = np.flatnonzero(theirs != ids[i])
        near = near[(sketches[near] == sketch).sum(axis=1) * 2 > REGISTERS]
        if not len(near):
            continue
        near = near[may_be_similar(sketch, sketches[near], np.full(len(near), size), sizes[near])]
        if not len(near):
            continue
        if known is None:
            sets = [shingle_set(t) for t in texts]
            known, flat = np.unique(np.concatenate(sets), return_inverse=True)
            codes = np.split(flat, np.cumsum([len(s) for s in sets])[:-1])
        for k in near[_overlapping(shingle_set(text), known, [codes[k] for k in near])]:
            if theirs[k] != ids[i]:
                ids[ids == theirs[k]] = ids[i]
                yield node, names[k]


def _left_apart(members: DataFrame, labels: DataFrame, nodes: DataFrame) -> DataFrame:
    """Links ``(a, b)`` between components whose documents meet in a bucket.

    Per bucket of more than two (two were compared before), members outside its
    largest component are compared with all its members, block by block. Blocks
    are bounded in members and in shingles, so a large bucket or one of very
    long texts is never in one task whole, and only links become rows.
    """
    placed = members.join(labels, "node", "left").select("key", "node", "n_shingles", F.coalesce("component", "node").alias("component"))
    parts = placed.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("shingles"))
    buckets = (
        parts.groupBy("key")
        .agg(
            F.sum("n").alias("size"),
            F.sum("shingles").alias("shingles"),
            F.max(F.struct("n", "component", "shingles")).alias("main"),
            F.count("*").alias("components"),
        )
        .where("components > 1 AND size > 2")
    )

    def blocks(size: Column, shingles: Column) -> Column:
        return F.ceil(F.greatest(size / BLOCK, shingles / BLOCK_SHINGLES)).cast("int")

    buckets = buckets.select(
        "key",
        F.col("main.component").alias("main"),
        blocks(F.col("size"), F.col("shingles")).alias("blocks"),
        blocks(F.col("size") - F.col("main.n"), F.col("shingles") - F.col("main.shingles")).alias("apart_blocks"),
    )
    rows = placed.join(buckets, "key")

    def own(count: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.col(count)).cast("int")

    def every(count: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

    pivots = rows.where("component <> main").withColumns({"block": every("blocks"), "apart": own("apart_blocks")})
    others = rows.withColumn("block", own("blocks")).withColumn("apart", every("apart_blocks"))
    columns = "key", "block", "apart"
    pivots = pivots.select(*columns, F.lit(0).alias("role"), "node", "component")
    others = others.select(*columns, F.lit(1).alias("role"), "node", "component")

    def compare(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[:3]):
            sides: tuple[list, list] = ([], [])
            for row in group:
                sides[row[3]].append(row[4:])
            if all(sides):
                yield from _joining_links(*sides)

    dealt = pivots.union(others).join(nodes, "node")
    dealt = dealt.select("key", "block", "apart", "role", "node", "component", "n_shingles", "bands", "text")
    ordered = dealt.repartition("key", "block", "apart").sortWithinPartitions("key", "block", "apart")
    return map_rows(ordered, compare, "a binary, b binary")


def _linked(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Sketches of all documents, one row per shingle set, and ``node, component`` of the linked sets."""
    sketches = cut_lineage(sketch_documents(docs))
    nodes = (
        sketches.where("node IS NOT NULL")
        .groupBy("node")
        .agg(F.min("doc_id").alias("doc_id"), F.min("row_key").alias("row_key"), F.any_value("n_shingles").alias("n_shingles"), F.any_value("bands").alias("bands"))
    )
    keyed = nodes.select("node", "n_shingles", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("n"), F.min("node").alias("centre")).where("n > 1")
    members = cut_lineage(keyed.join(shared.select("key", "centre"), "key"))

    texts = whole_texts(docs)
    texts = texts.select(row_key(texts).alias("row_key"), "text")
    met = nodes.join(members.select("node").distinct(), "node").select("node", "row_key", "n_shingles", "bands")
    met = cut_lineage(met.join(texts, "row_key").dropDuplicates(["node"]).select("node", "n_shingles", "bands", "text"))

    ordered = F.least("centre", "node").alias("a"), F.greatest("centre", "node").alias("b")
    first = members.where("node <> centre").select(*ordered).distinct()
    labels = connected_components(_confirmed(cut_lineage(_likely(first, met)), met))
    more = cut_lineage(_left_apart(members.drop("centre"), labels, met))
    if not more.isEmpty():
        labels = connected_components(labels.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return sketches, nodes, labels


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` per document.

    Documents are linked when their sets of five-word shingles overlap by at
    least 75 % of their union. ``component_id`` is the smallest ``doc_id``
    reachable over links, ``kept`` marks the document that bears it. Documents
    without words or text have no shingles and no links. Rows that share a
    ``doc_id`` each get a row; rows without one never name a component.
    """
    sketches, nodes, labels = _linked(docs)
    own = nodes.select("node", "doc_id").join(labels, "node")
    names = own.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    single = sketches.groupBy("node").agg(F.min("doc_id").alias("own_id"))
    named = single.join(labels, "node", "left").join(names, "component", "left")
    named = named.where("node IS NOT NULL").select("node", F.coalesce("component_id", "own_id").alias("component_id"))
    return (
        sketches.select("doc_id", "n_shingles", "node")
        .join(named, "node", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every near-duplicate group, with all its columns; repeated rows count once."""
    sketches, _, labels = _linked(docs)
    rows = sketches.where("node IS NOT NULL").join(labels, "node", "left")
    rows = rows.select("row_key", "doc_id", F.coalesce("component", "node").alias("group"))
    # The smallest doc_id stays; rows without one come last.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key"))
    groups = rows.groupBy("group").agg(first["row_key"].alias("kept_key"), F.count("*").alias("n")).where("n > 1")
    copies = rows.join(groups, "group").where("row_key <> kept_key").select(F.col("row_key").alias("_row_key")).distinct()
    kept = docs.withColumn("_row_key", row_key(docs)).join(copies, "_row_key", "left_anti")
    return kept.dropDuplicates(["doc_id", "text"]).select(docs.columns)
