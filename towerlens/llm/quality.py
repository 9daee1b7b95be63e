"""Text quality scores from a small set of labelled documents.

Method: factorisation machine (Rendle, 2010). Inputs are hashed words, statistics
of the text's structure and its length; every pair of inputs interacts through
low-rank factors, and the sum over all pairs is computed in linear time as half
the difference between the squared sum and the sum of squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows, whole_texts

WORD_BUCKETS = 2048
FACTORS = 6
# Labelled documents that the model is fitted on at most, picked by a hash of their id.
TRAINING_DOCUMENTS = 4000
# A document is accepted from this score on.
ACCEPTED = 0.3

_PASSES = 30
_BATCH = 64
_RATE = 0.02
_SHRINK = 1e-5


def _byte_classes() -> np.ndarray:
    """Columns: small letters, capitals, digits, blanks, line ends, bytes beyond ASCII, sentence marks, other marks."""
    table = np.zeros((256, 8))
    for code in range(256):
        char = chr(code)
        place = (
            5 if code > 127 else 0 if char.islower() else 1 if char.isupper() else 2 if char.isdigit()
            else 4 if char == "\n" else 3 if char.isspace() else 6 if char in ".,;:'-" else 7
        )
        table[code, place] = 1
    return table


_CLASSES = _byte_classes()
_STATISTICS = 16


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Indices and values of the non-zero inputs: a constant, structure statistics, then hashed words."""
    raw = text.encode("utf-8")
    words = raw.lower().split()
    size, count = max(1, len(raw)), max(1, len(words))
    hashes = np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))
    distinct, times = np.unique(hashes, return_counts=True)
    lines = raw.split(b"\n")
    shares = np.bincount(np.frombuffer(raw, np.uint8), minlength=256) @ _CLASSES / size
    pairs = len(np.unique(hashes[:-1] * np.uint32(31) + hashes[1:])) if len(words) > 1 else count
    statistics = [
        1.0,
        np.log1p(len(raw)) / 10,
        len(raw) / count / 10,
        len(distinct) / count,
        pairs / count,
        float(times.max()) / count if len(words) else 0.0,
        len(set(lines)) / len(lines),
        len(lines) / count,
        *np.sqrt(shares),
    ]
    buckets = np.bincount(distinct % WORD_BUCKETS, weights=times, minlength=WORD_BUCKETS)
    used = np.flatnonzero(buckets)
    return (
        np.concatenate((np.arange(_STATISTICS), used + _STATISTICS)),
        np.concatenate((statistics, np.sqrt(buckets[used] / count))),
    )


class FactorisationMachine:
    """Binary classifier with low-rank interactions of all pairs of inputs."""

    def __init__(self, inputs: int = _STATISTICS + WORD_BUCKETS, factors: int = FACTORS):
        self.weights = np.zeros(inputs)
        self.factors = np.random.default_rng(3).normal(0, 0.05, (inputs, factors))

    def margin(self, index: np.ndarray, value: np.ndarray) -> float:
        scaled = self.factors[index] * value[:, None]
        pairs = (scaled.sum(axis=0) ** 2 - (scaled**2).sum(axis=0)).sum() / 2
        return float(self.weights[index] @ value + pairs)

    def score(self, index: np.ndarray, value: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.margin(index, value), -30, 30))))

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> FactorisationMachine:
        """Logistic loss by Adam over shuffled batches."""
        random = np.random.default_rng(5)
        state = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (self.weights, self.factors)]
        step = 0
        for _ in range(_PASSES):
            order = random.permutation(len(rows))
            for start in range(0, len(rows), _BATCH):
                picked = order[start : start + _BATCH]
                index = np.concatenate([rows[i][0] for i in picked])
                value = np.concatenate([rows[i][1] for i in picked])
                starts = np.cumsum([0, *(len(rows[i][0]) for i in picked[:-1])])
                sizes = np.diff([*starts, len(index)])
                scaled = self.factors[index] * value[:, None]
                sums = np.add.reduceat(scaled, starts)
                margins = np.add.reduceat(self.weights[index] * value, starts)
                margins += (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
                miss = (1 / (1 + np.exp(-np.clip(margins, -30, 30))) - labels[picked]) / len(picked)
                slope = miss.repeat(sizes) * value
                by_factor = slope[:, None] * (sums.repeat(sizes, axis=0) - scaled)
                columns = [np.bincount(index, by_factor[:, k], len(self.weights)) for k in range(by_factor.shape[1])]
                step += 1
                for (param, mean, square), change in zip(
                    state, (np.bincount(index, slope, len(self.weights)), np.stack(columns, axis=1))
                ):
                    change += _SHRINK * param
                    mean += 0.1 * (change - mean)
                    square += 0.001 * (change**2 - square)
                    param -= _RATE * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
        return self


def fit_quality_model(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> FactorisationMachine:
    """Fit on at most ``documents`` labelled documents; ``labels`` has ``doc_id`` and a 0/1 ``quality``.

    Of repeated ids and texts one is used. Without labels every score is 0.5.
    """
    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    picked = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(documents)

    def features(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, quality in rows:
            yield doc_id, quality, *text_features(text)

    rows = map_rows(
        whole_texts(docs).join(F.broadcast(picked), "doc_id").select("doc_id", "text", F.col("quality").cast("int")),
        features,
        "doc_id long, quality int, inputs array<int>, amounts array<float>",
    ).collect()
    rows = sorted({row["doc_id"]: row for row in rows}.values(), key=lambda row: row["doc_id"])
    machine = FactorisationMachine()
    if not rows:
        return machine
    inputs = [(np.array(row["inputs"]), np.array(row["amounts"])) for row in rows]
    return machine.fit(inputs, np.array([row["quality"] for row in rows], dtype=float))


def held_out() -> Column:
    """Whether a document is kept out of training: every fifth by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5 == 0


def quality_score(docs: DataFrame, labels: DataFrame, text: str = "text") -> Column:
    """Column with the chance that a text is of quality 1, by a model fitted on the documents not held out."""
    machine = fit_quality_model(docs, labels.where(~held_out()))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([machine.score(*text_features(value)) for value in texts], dtype=float)

    return score(F.coalesce(text, F.lit("")))


def score_quality(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every document.

    ``score`` comes from the whole text alone; null texts count as empty. Labels
    of held-out documents are not used.
    """
    scored = docs.select("doc_id", held_out().alias("held_out"), quality_score(docs, labels).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= accepted).cast("int"))


def keep_accepted(docs: DataFrame, labels: DataFrame, accepted: float = ACCEPTED) -> DataFrame:
    """The documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(docs, labels) >= accepted)
