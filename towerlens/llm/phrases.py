"""Phrases whose words occur together more often than their parts suggest.

Method: tries of frequent phrases, used level by level. A phrase can only be
frequent if the phrases without its first and without its last word are (the
Apriori rule). So the phrases found last are put into a double-array trie, which
every task gets. All positions of its texts walk down that trie at the same time
in numpy; a position is a candidate where it and the next one end in a phrase.
Candidates are counted per task and summed.

If the phrases don't fit one trie, a table of bits takes its place, whose size does not
grow with the corpus (a Bloom filter). It knows phrases by a 64-bit number and may take
others for frequent. So candidates are counted by number, and one last reading counts
the words themselves of those that are left. The texts are read once for each length
and once more, however many phrases there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import reduce
from hashlib import blake2b
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows
from towerlens.sources.sinks import cut_lineage

NO_LANGUAGE = "und"
LONGEST = 5
LEAST_COUNT = 100
REPORTED = 2000

# Phrases that one trie holds at most, which bounds what is sent to the driver and to the tasks.
TRIE_PHRASES = 300_000
# Distinct words that a task counts before it hands them on, and positions that walk a trie together.
WORDS_HELD = 300_000
POSITIONS_TOGETHER = 1_000_000
# Distinct candidates that a task holds before it hands them on.
CANDIDATES_HELD = 2_000_000
# Counts of candidates that go to Spark together.
COUNTS_PER_BATCH = 10_000
# Distinct phrases that a task holds in words before it hands them on.
PHRASES_HELD = 500_000
# The table of bits has 2 to the power of this many, 32 MB; each phrase sets two of them.
MARK_BITS = 28

# Capitals become small letters, marks that end a piece become one mark.
_PREPARED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz" + b"." * 9)


def words_and_marks(text: bytes) -> list[bytes]:
    """Words of a text in UTF-8, with ``.`` between its pieces."""
    return text.translate(_PREPARED).replace(b".", b" . ").split()


def _texts(docs: DataFrame) -> DataFrame:
    lang = F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang")
    return docs.where("text IS NOT NULL").select(lang, F.col("text").cast("binary").alias("text"))


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, phrase, n`` for every word, and with a null phrase for all words of a language."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: dict[str, Counter] = {}

        def counted() -> Iterator[tuple]:
            for lang, words in held.items():
                del words[b"."]
                yield lang, None, words.total()
                yield from ((lang, word.decode(), n) for word, n in words.items())
            held.clear()

        for lang, text in rows:
            held.setdefault(lang, Counter()).update(words_and_marks(text))
            if sum(map(len, held.values())) > WORDS_HELD:
                yield from counted()
        yield from counted()

    counts = map_rows(_texts(docs), count, "lang string, phrase string, n long", rows_per_batch=10_000)
    return counts.groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


class DoubleArrayTrie:
    """Sequences of positive integers of one length.

    Node ``s`` leads over symbol ``c`` to node ``base[s] + c`` if ``check`` there names
    ``s``. Node 0 is the root; positions at -1 are dead and stay dead.
    """

    def __init__(self, phrases: np.ndarray):
        """``phrases`` has one sequence per row; ``ends`` names the node where each one ends."""
        symbols = int(phrases.max(initial=0)) + 1
        self.base, self.check = np.zeros(2 * symbols, np.int64), np.full(2 * symbols, -1, np.int64)
        nodes = np.zeros(len(phrases), np.int64)
        for level, column in enumerate(phrases.T):
            edges, inverse = np.unique(nodes * symbols + column, return_inverse=True)
            parents, children = edges // symbols, edges % symbols
            starts = np.flatnonzero(np.diff(parents, prepend=-1))
            sizes = np.diff(np.append(starts, len(parents)))
            if level == 0:
                self.check[children] = 0
            else:
                self._free, self._size, self._start = 1, 0, 0
                for i in np.flatnonzero(sizes > 1)[np.argsort(-sizes[sizes > 1], kind="stable")].tolist():
                    self._place(int(parents[starts[i]]), children[starts[i] : starts[i] + sizes[i]])
                alone = starts[sizes == 1]
                self._place_single(parents[alone], children[alone], symbols)
            nodes = (self.base[parents] + children)[inverse]
        self.ends = nodes
        used = 1 + int(np.flatnonzero(self.check >= 0).max(initial=0))
        self.base, self.check = self.base[:used].copy(), self.check[:used].copy()

    def _grow(self, size: int) -> None:
        if size > len(self.check):
            more = max(size - len(self.check), len(self.check) // 2)
            self.base = np.append(self.base, np.zeros(more, np.int64))
            self.check = np.append(self.check, np.full(more, -1, np.int64))

    def _place(self, parent: int, children: np.ndarray) -> None:
        """Give a node a base at which all its children fall on free places.

        Nodes come with the most children first. The search goes on where the node before found its base, as what lies
        before was too full, and starts over when nodes are down to half the children, which fit into smaller gaps.
        """
        while self._free < len(self.check) and self.check[self._free] >= 0:
            self._free += 1
        if len(children).bit_length() != self._size:
            self._size, self._start = len(children).bit_length(), 0
        at, width = max(self._free, self._start, int(children[0])), 16
        while True:
            bases = np.arange(at, at + width) - children[0]
            self._grow(at + width + int(children[-1]))
            fits = np.flatnonzero((self.check[bases[:, None] + children] < 0).all(axis=1))
            if len(fits):
                break
            at, width = at + width, min(4 * width, max(16, 100_000 // len(children)))
        self._start = at + int(fits[0])
        self.base[parent] = bases[fits[0]]
        self.check[bases[fits[0]] + children] = parent

    def _place_single(self, parents: np.ndarray, children: np.ndarray, symbols: int) -> None:
        """Nodes with one child take the free places that are left, in any order."""
        self._grow(symbols + len(parents) + int((self.check >= 0).sum()))
        places = np.flatnonzero(self.check[symbols:] < 0)[: len(parents)] + symbols
        self.base[parents] = places - children
        self.check[places] = parents

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where every position gets with its next symbol; symbol 0 leads nowhere."""
        places = self.base[nodes] + symbols
        inside = (nodes >= 0) & (symbols > 0) & (places < len(self.check))
        places[~inside] = 0
        return np.where(inside & (self.check[places] == nodes), places, -1)


def _merged(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, places = np.unique(np.concatenate([keys for keys, _ in counted]), return_inverse=True)
    return keys, np.bincount(places, weights=np.concatenate([n for _, n in counted]), minlength=len(keys)).astype(np.int64)


class _LongerPhrases:
    """Counts phrases of one language that are a word longer than those of a trie.

    They begin and end with one of its phrases. ``numbers`` gives the trie's symbol of each word.
    """

    def __init__(self, trie: DoubleArrayTrie, depth: int, numbers: dict[bytes, int]):
        self.trie, self.depth, self.numbers = trie, depth, numbers
        self.texts: list[np.ndarray] = []
        self.waiting = 0
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, words: list[bytes]) -> Iterator[pa.RecordBatch]:
        """Take the words of a text; gives out counts as ``node, word, n``, with the next word, where memory asks for it."""
        symbols = np.fromiter(map(self.numbers.get, words, repeat(0)), np.int64, len(words))
        self.texts += [symbols, np.zeros(1, np.int64)]
        self.waiting += len(words) + 1
        if self.waiting >= POSITIONS_TOGETHER:
            self._walk()
            if sum(len(keys) for keys, _ in self.held) > CANDIDATES_HELD:
                self.held = [_merged(self.held)]
        if sum(len(keys) for keys, _ in self.held[:1]) > CANDIDATES_HELD // 2:
            yield from self.counted()

    def _walk(self) -> None:
        symbols = np.concatenate(self.texts)
        self.texts, self.waiting = [], 0
        nodes = np.zeros(max(0, len(symbols) - self.depth + 1), np.int64)
        for place in range(self.depth):
            nodes = self.trie.step(nodes, symbols[place : place + len(nodes)])
        first, after = nodes[:-1], symbols[self.depth :]
        fits = (first >= 0) & (after > 0) & (nodes[1:] >= 0)
        keys = first[fits] << 32 | after[fits]
        self.held.append(_merged([(keys, np.ones(len(keys)))]))

    def counted(self) -> Iterator[pa.RecordBatch]:
        """Give out all counts so far and forget them."""
        if self.texts:
            self._walk()
        if self.held:
            keys, counts = _merged(self.held)
            columns = {"node": (keys >> 32).astype(np.int32), "word": (keys & 0xFFFFFFFF).astype(np.int32), "n": counts}
            yield from pa.table(columns).to_batches(COUNTS_PER_BATCH)
        self.held = []


def _count_longer(docs: DataFrame, known: DataFrame, depth: int, least_count: int) -> DataFrame:
    """``lang, phrase, n`` for frequent phrases of ``depth + 1`` words that begin and end with one of ``known``.

    Until the counts are summed, a phrase is written as a node of the trie and the next word.
    """
    table = known.select("lang", "phrase").toArrow()
    langs, phrases = table["lang"].to_pylist(), table["phrase"].to_pylist()
    numbers: dict[str, dict[bytes, int]] = {lang: {b".": 0} for lang in langs}
    rows, last = [], 0
    for lang, phrase in zip(langs, phrases):
        own, row = numbers[lang], []
        for word in phrase.encode().split(b" "):
            if word not in own:
                last += 1
                own[word] = last
            row.append(own[word])
        rows.append(row)
    trie = DoubleArrayTrie(np.array(rows, np.int64).reshape(-1, depth))
    shared = docs.sparkSession.sparkContext.broadcast((trie, list(zip(langs, phrases)), numbers))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, _, numbers = shared.value
        counters = {lang: _LongerPhrases(trie, depth, own) for lang, own in numbers.items()}
        for batch in batches:
            for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
                if lang in counters:
                    yield from counters[lang].add(words_and_marks(text))
        for counter in counters.values():
            yield from counter.counted()

    def name(rows: Iterator[tuple]) -> Iterator[tuple]:
        trie, phrases, numbers = shared.value
        at = dict(zip(trie.ends.tolist(), phrases))
        words = {number: word.decode() for own in numbers.values() for word, number in own.items()}
        for node, word, n in rows:
            lang, phrase = at[node]
            yield lang, f"{phrase} {words[word]}", n

    found = _texts(docs).mapInArrow(count, "node int, word int, n long")
    frequent = found.groupBy("node", "word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)
    return map_rows(frequent, name, "lang string, phrase string, n long")


class _WordNumbers(dict):
    """A 64-bit number for each word of a language, the same in every task, and 0 for the mark between pieces."""

    def __init__(self, lang: str):
        super().__init__({b".": 0})
        self.lang = lang.encode() + b" "

    def __missing__(self, word: bytes) -> int:
        number = self[word] = int.from_bytes(blake2b(self.lang + word, digest_size=8).digest()) or 1
        return number


def _phrase_numbers(words: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the phrase that starts at each word, and whether it lies within a piece."""
    count = max(0, len(words) - length + 1)
    numbers = np.zeros(count, np.uint64)
    for place in range(length):
        numbers = numbers * np.uint64(0x9E3779B97F4A7C15) + words[place : place + count]
    ends = np.append(0, np.cumsum(words == 0))
    return numbers, ends[length:] == ends[: len(ends) - length] if count else np.zeros(0, bool)


def _texts_together(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[tuple[str, bytes]], list[int]]]:
    """The numbers of the words of many texts in a row, the texts with their languages, and where each one starts."""
    known: dict[str, _WordNumbers] = {}
    numbers, texts, starts, size = [], [], [], 0
    for batch in batches:
        for lang, text in zip(*(column.to_pylist() for column in batch.columns)):
            words = [*words_and_marks(text), b"."]
            if lang not in known:
                known[lang] = _WordNumbers(lang)
            numbers.append(np.fromiter(map(known[lang].__getitem__, words), np.uint64, len(words)))
            texts.append((lang, text))
            starts.append(size)
            size += len(words)
            if size >= POSITIONS_TOGETHER:
                yield np.concatenate(numbers), texts, starts
                numbers, texts, starts, size = [], [], [], 0
                if sum(map(len, known.values())) > WORDS_HELD:
                    known = {}
    if texts:
        yield np.concatenate(numbers), texts, starts


def _marks(numbers: DataFrame) -> np.ndarray:
    """The table of bits, in bytes, with the bits of every ``number`` set."""
    two = F.shiftrightunsigned("number", 64 - MARK_BITS), F.col("number").bitwiseAND((1 << MARK_BITS) - 1)
    # Spark's bitmaps count from 1.
    bits = numbers.select(F.explode(F.array(*[bit + 1 for bit in two])).alias("bit"))
    part = F.bitmap_bucket_number("bit").alias("part")
    parts = bits.groupBy(part).agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toArrow()
    table = np.zeros((1 << MARK_BITS) // 8, np.uint8)
    for part, own in zip(parts["part"].to_pylist(), parts["bits"].to_pylist()):
        table[(part - 1) * len(own) : part * len(own)] = np.frombuffer(own, np.uint8)
    return table


def _marked(table: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    def is_set(bits: np.ndarray) -> np.ndarray:
        return table[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1 == 1

    found = is_set(numbers >> np.uint64(64 - MARK_BITS))
    found[found] = is_set(numbers[found] & np.uint64((1 << MARK_BITS) - 1))
    return found


def _count_numbers(docs: DataFrame, marks: np.ndarray, length: int, least_count: int) -> DataFrame:
    """``number`` of all frequent phrases of ``length`` words that begin and end with a marked one."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def counted() -> pa.RecordBatch:
            numbers, counts = _merged(held)
            return pa.RecordBatch.from_arrays([pa.array(numbers.view(np.int64)), pa.array(counts)], ["number", "n"])

        for words, *_ in _texts_together(batches):
            parts, _ = _phrase_numbers(words, length - 1)
            known = _marked(shared.value, parts)
            numbers, whole = _phrase_numbers(words, length)
            numbers = numbers[whole & known[:-1] & known[1:]]
            held.append(_merged([(numbers, np.ones(len(numbers)))]))
            if sum(len(numbers) for numbers, _ in held) > CANDIDATES_HELD:
                held = [_merged(held)]
                if len(held[0][0]) > CANDIDATES_HELD // 2:
                    yield counted()
                    held = []
        if held:
            yield counted()

    found = _texts(docs).mapInArrow(count, "number long, n long")
    return found.groupBy("number").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count).select("number")


def _count_marked(docs: DataFrame, marks: np.ndarray, lengths: range, least_count: int) -> DataFrame:
    """``lang, phrase, words, n`` for the frequent ones among the marked phrases, counted by their words."""
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        phrases: dict[int, tuple[str, str, int]] = {}

        def counted() -> pa.RecordBatch:
            langs, names, sizes = zip(*phrases.values())
            columns = [pa.array(langs), pa.array(names), pa.array(sizes, pa.int32()), pa.array(counts.values(), pa.int64())]
            return pa.RecordBatch.from_arrays(columns, ["lang", "phrase", "words", "n"])

        for numbers, together, starts in _texts_together(batches):
            words = [word for _, text in together for word in (*words_and_marks(text), b".")]
            for length in lengths:
                found, whole = _phrase_numbers(numbers, length)
                places = np.flatnonzero(whole & _marked(shared.value, found))
                found, first, n = np.unique(found[places], return_index=True, return_counts=True)
                places = places[first]
                texts = np.searchsorted(starts, places, "right") - 1
                for number, place, text, more in zip(found.tolist(), places.tolist(), texts.tolist(), n.tolist()):
                    if number in counts:
                        counts[number] += more
                    else:
                        counts[number] = more
                        phrases[number] = together[text][0], b" ".join(words[place : place + length]).decode(), length
                if len(counts) > PHRASES_HELD:
                    yield counted()
                    counts, phrases = {}, {}
        if counts:
            yield counted()

    found = _texts(docs).mapInArrow(count, "lang string, phrase string, words int, n long")
    return found.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _count_many(docs: DataFrame, known: DataFrame, depth: int, longest: int, least_count: int) -> DataFrame:
    """``lang, phrase, words, n`` for frequent phrases of more than ``depth`` words, where ``known`` has those of ``depth``."""

    def number(rows: Iterator[tuple]) -> Iterator[tuple]:
        langs: dict[str, _WordNumbers] = {}
        for lang, phrase in rows:
            words = langs.setdefault(lang, _WordNumbers(lang))
            numbers, _ = _phrase_numbers(np.array([words[word] for word in phrase.encode().split(b" ")], np.uint64), depth)
            yield (int(numbers.view(np.int64)[0]),)

    marks = _marks(map_rows(known.select("lang", "phrase"), number, "number long", rows_per_batch=10_000))
    every = np.zeros_like(marks)
    for length in range(depth + 1, longest + 1):
        marks = _marks(_count_numbers(docs, marks, length, least_count))
        if not marks.any():
            break
        every |= marks
    return _count_marked(docs, every, range(depth + 1, longest + 1), least_count)


def frequent_phrases(
    docs: DataFrame, longest: int = LONGEST, least_count: int = LEAST_COUNT, trie_phrases: int = TRIE_PHRASES
) -> tuple[DataFrame, DataFrame]:
    """``lang, phrase, words, n`` for phrases of up to ``longest`` words, and ``lang, n`` for all words.

    Phrases are counted within pieces of the text, overlaps included; those with
    fewer than ``least_count`` occurrences in their language are left out.
    """
    words = cut_lineage(count_words(docs).where(F.col("phrase").isNull() | (F.col("n") >= least_count)))
    found = [words.where("phrase IS NOT NULL").select("lang", "phrase", F.lit(1).alias("words"), "n")]
    for length in range(2, longest + 1):
        size = found[-1].count()
        if not size:
            break
        if size > trie_phrases:
            found.append(cut_lineage(_count_many(docs, found[-1], length - 1, longest, least_count)))
            break
        counts = _count_longer(docs, found[-1], length - 1, least_count)
        found.append(cut_lineage(counts.select("lang", "phrase", F.lit(length).alias("words"), "n")))
    return reduce(DataFrame.union, found), words.where("phrase IS NULL").select("lang", "n")


def _without_parts(phrases: DataFrame) -> DataFrame:
    """Drops phrases that a longer one holds and that never occur outside it.

    What stands between the two occurs as often, so one more word on either side is enough to look at.
    """
    ends = F.array(*[F.expr(f"substring_index(phrase, ' ', {sign}(words - 1))") for sign in ("", "-")])
    parts = phrases.where("words > 2").select("lang", F.explode(ends).alias("phrase"), "n").distinct()
    return phrases.join(parts, ["lang", "phrase", "n"], "left_anti")


def mine_phrases(
    docs: DataFrame,
    longest: int = LONGEST,
    least_count: int = LEAST_COUNT,
    reported: int = REPORTED,
    trie_phrases: int = TRIE_PHRASES,
) -> DataFrame:
    """The ``reported`` best phrases of every language: ``lang, rank, phrase, a, l, r, n, score``.

    ``a`` counts the phrase, ``l`` and ``r`` its first words and the rest, ``n`` all
    words of the language. The score is 1000 * a * n / (l * r), rounded down, for
    the cut where it is lowest (of equal ones the first). Texts without language
    count as ``und``; null and empty texts have no words. Every row counts, repeated
    ones too. ``trie_phrases`` bounds the memory of a trie, not the result.
    """
    phrases, totals = frequent_phrases(docs, longest, least_count, trie_phrases)
    counts = phrases.select("lang", "phrase", "n")
    cut = F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")
    cuts = _without_parts(phrases.where("words > 1")).select("lang", "phrase", F.col("n").alias("a"), "words", cut)
    cuts = cuts.withColumns(
        {"first": F.expr("substring_index(phrase, ' ', cut)"), "rest": F.expr("substring_index(phrase, ' ', cut - words)")}
    )
    scored = (
        cuts.join(counts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
        .join(counts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"])
        .join(F.broadcast(totals), "lang")
        # Decimals hold the products, which may pass 64 bits.
        .withColumn("score", F.expr("(1000 * CAST(a AS DECIMAL(17)) * CAST(n AS DECIMAL(17))) div (CAST(l AS DECIMAL(19)) * r)"))
        .groupBy("lang", "phrase", "a", "n")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("least"))
        .select("lang", "phrase", "a", "least.l", "least.r", "n", "least.score")
    )
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= reported)
    return ranked.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
