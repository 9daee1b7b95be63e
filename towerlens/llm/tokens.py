"""Byte-level BPE token ids of whole texts."""

from __future__ import annotations

import base64
import json
import os
import re
from array import array
from functools import lru_cache

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
# Names the added tokens, which the ranks leave out.
TOKENIZER_FILE = "byte_bpe_50k.json"

# How the vocabulary splits text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


# Runs of white space that the pattern's engine can't hold; shorter ones go through the pattern.
LONG_BLANKS = 10_000
_BLANK = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_LONG_RUN = re.compile(f"(?<![{_BLANK}])[{_BLANK}]{{{LONG_BLANKS},}}")


class TextEncoder:
    """Token ids of a text as arrays of unsigned 32-bit integers."""

    def __init__(self, tokenizer_dir: str):
        import tiktoken

        with open(os.path.join(tokenizer_dir, VOCABULARY_FILE), "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        with open(os.path.join(tokenizer_dir, TOKENIZER_FILE), encoding="utf-8") as file:
            added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
        self._encoding = tiktoken.Encoding("byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
        self._added = re.compile("(" + "|".join(map(re.escape, added)) + ")")
        self._ids = added
        # Bytes of every token, by id.
        self.bytes = {i: token for token, i in ranks.items()}

    def encode(self, text: str) -> array:
        """Ids where a string that names an added token, such as ``<|endoftext|>``, is that one token."""
        if len(text) < LONG_BLANKS or not _LONG_RUN.search(text):
            return array("I", self._encoding.encode(text, allowed_special="all"))
        ids = array("I")
        for i, part in enumerate(self._added.split(text)):
            ids.extend([self._ids[part]] if i % 2 else self.encode_plain(part))
        return ids

    def encode_plain(self, text: str) -> array:
        """Ids where names of added tokens are ordinary text."""
        if len(text) < LONG_BLANKS:
            return array("I", self._encoding.encode_ordinary(text))
        ids, done = array("I"), 0
        for run in _LONG_RUN.finditer(text):
            # The last character belongs to the word that follows, if there is one.
            end = run.end() - (run.end() < len(text))
            ids.extend(self._encoding.encode_ordinary(text[done : run.start()]))
            ids.extend(self._encoding._encode_single_piece(text[run.start() : end]))
            done = end
        ids.extend(self._encoding.encode_ordinary(text[done:]))
        return ids


@lru_cache(maxsize=2)
def text_encoder(tokenizer_dir: str) -> TextEncoder:
    """The encoder of this process; worker processes keep it between tasks."""
    return TextEncoder(tokenizer_dir)
