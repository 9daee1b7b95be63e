"""SentencePiece ids of whole texts, and texts from ids.

Method: streaming Viterbi. For every position the encoder keeps the one piece
that ends the best encoding up to there. It looks back no further than the
longest piece, and as soon as the paths of all positions that may still be
continued share a boundary, the ids before it are final and leave the window.

The vocabulary is of the merge kind, where the best encoding is the one that
merging would give: a piece may follow another only if merging the two together
leaves them apart. No piece goes on past the end of a run of letters or of other
characters, so all paths meet there, and repeated runs are answered from a
bounded table.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame

from towerlens.llm.rows import map_rows, whole_texts

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"

# Runs and piece pairs that a worker process remembers at most.
REMEMBERED = 500_000


class PieceEncoder:
    """Encoder and decoder of one SentencePiece merge vocabulary with byte fallback."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = range(model.get_piece_size())
        plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i): i for i in plain}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        self.bytes = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.longest = max(map(len, self.ids))
        letters = "".join(sorted({c for piece in self.ids for c in piece if c.isalpha()}))
        # Runs of letters and runs of other characters, each with the spaces before it.
        self.runs = re.compile(f"{SPACE}*(?:[{letters}]+|[^{letters}{SPACE}]*)")
        if not all(map(self.runs.fullmatch, self.ids)):
            raise ValueError("the vocabulary has pieces that go on after a run's end")
        self.texts = {i: piece.replace(SPACE, " ").encode("utf-8") for piece, i in self.ids.items()}
        self.texts |= {i: bytes([b]) for b, i in enumerate(self.bytes)}
        self.whole = {piece for piece in self.ids if len(piece) == 1 or self._merged(piece) == [piece]}
        self.apart: dict[tuple[str, str], bool] = {}
        self.words: dict[str, bytes] = {}

    def _merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging the best-scored neighbours, leftmost first."""
        parts, score, never = list(text), self.scores.get, -float("inf")
        while len(parts) > 1:
            scores = [score(a + b, never) for a, b in zip(parts, parts[1:])]
            best = max(scores)
            if best == never:
                break
            i = scores.index(best)
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def _may_follow(self, before: str, piece: str) -> bool:
        """Whether merging leaves two pieces apart; the answer is remembered."""
        if len(self.apart) >= REMEMBERED:
            self.apart.clear()
        both = before + piece
        fits = self.apart[before, piece] = both not in self.whole and self._merged(both) == [before, piece]
        return fits

    def stream(self, text: str) -> Iterator[str]:
        """Pieces of a text, each given out as soon as it is final."""
        whole, longest, apart = self.whole, self.longest, self.apart
        # The last piece of the best encoding up to every position of the window, which starts at ``settled``.
        last, settled = [""], 0

        def path(end: int) -> list[int]:
            ends = [end]
            while ends[-1] > settled:
                ends.append(ends[-1] - len(last[ends[-1] - settled]))
            return ends

        for end in range(1, len(text) + 1):
            for start in range(max(settled, end - longest), end):
                piece = text[start:end]
                if piece in whole or end - start == 1:
                    before = last[start - settled]
                    fits = not before or apart.get((before, piece))
                    if fits or fits is None and self._may_follow(before, piece):
                        last.append(piece)
                        break
            if end - settled >= 4 * longest:
                paths = [set(path(e)) for e in range(end - longest + 1, end + 1)]
                boundary = max(set.intersection(*paths))
                if boundary > settled:
                    yield from (last[e - settled] for e in reversed(path(boundary)[:-1]))
                    last, settled = last[boundary - settled :], boundary
        yield from [last[e - settled] for e in reversed(path(len(text))[:-1])]

    def _word(self, word: str) -> bytes:
        ids = array("i")
        for piece in self.stream(word):
            known = self.ids.get(piece)
            ids.extend([known] if known is not None else [self.bytes[b] for b in piece.encode("utf-8")])
        return ids.tobytes()

    def encode(self, text: str) -> array:
        """Ids of a whole text; an empty text has none."""
        ids = array("i")
        if not text:
            return ids
        words, known = self.runs.findall(SPACE + text.replace(" ", SPACE)), self.words
        found = list(map(known.get, words))
        for i, value in enumerate(found):
            if value is None:
                if len(known) >= REMEMBERED:
                    known.clear()
                value = found[i] = self._word(words[i])
                if len(words[i]) < 64:
                    known[words[i]] = value
        ids.frombytes(b"".join(found))
        return ids

    def decode(self, ids: array) -> str:
        """Text of the ids; the space that encoding puts in front is taken off."""
        return b"".join(map(self.texts.__getitem__, ids)).decode("utf-8", errors="replace")[1:]


@lru_cache(maxsize=2)
def piece_encoder(model_file: str) -> PieceEncoder:
    """The encoder of this process; worker processes keep it between tasks."""
    return PieceEncoder(model_file)


def encode_documents(docs: DataFrame, tokenizer_dir: str, with_ids: bool = True) -> DataFrame:
    """``doc_id, n_ids, ids_crc32, round_trip`` and, if asked, ``piece_ids`` per document.

    ``ids_crc32`` is the checksum of the ids as little-endian 32-bit integers, and
    ``round_trip`` tells whether decoding gives the text back; only texts that
    hold the vocabulary's own space mark do not. A null text counts as empty.
    """
    schema = "doc_id long, n_ids long, ids_crc32 long, round_trip boolean" + ", piece_ids array<int>" * with_ids
    model_file = os.path.join(tokenizer_dir, MODEL_FILE)

    def encode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = piece_encoder(model_file)
        for doc_id, text in rows:
            ids = encoder.encode(text)
            row = doc_id, len(ids), zlib.crc32(ids.tobytes()), encoder.decode(ids) == text
            # Arrow copies a NumPy array at once, other sequences id by id.
            yield (*row, np.asarray(ids)) if with_ids else row

    return map_rows(whole_texts(docs), encode, schema)


def decode_documents(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """``doc_id, text`` from ``doc_id, piece_ids``; null or no ids give an empty text."""
    model_file = os.path.join(tokenizer_dir, MODEL_FILE)

    def decode(rows: Iterator[tuple]) -> Iterator[tuple]:
        encoder = piece_encoder(model_file)
        return ((doc_id, encoder.decode(ids or [])) for doc_id, ids in rows)

    return map_rows(encoded.select("doc_id", "piece_ids"), decode, "doc_id long, text string")
