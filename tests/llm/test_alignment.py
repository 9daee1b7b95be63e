"""Token alignment against a plain version that compares all byte ranges."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pytest

from towerlens.llm import alignment

SCHEMA = "doc_id long, text string, block long, links string"


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def plain_rows(texts: list[str | None], folder: str) -> list[tuple]:
    """The libraries' own tokens, and a loop over all pairs of ranges."""
    import sentencepiece
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    aligner = alignment.token_aligner(folder)
    found = []
    for text in texts:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        pieces = [aligner._piece_bytes[i] for i in b]
        if b"".join(pieces) != (" " + (text or "")).encode():
            a = b = pieces = []
        a_ends = np.cumsum([len(aligner._text.bytes[i]) for i in a]).tolist()
        b_ends = np.cumsum([len(p) for p in pieces]).tolist()
        a_starts, b_starts = [0, *a_ends], [0, *b_ends]
        links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if a_starts[i] < b_ends[j] and b_starts[j] < a_ends[i]]
        cuts = sorted(set(a_ends) & set(b_ends))
        groups = []
        for start, end in zip([0, *cuts], cuts):
            sides = [[i for i, e in zip(ids, ends) if start < e <= end] for ids, ends in ((a, a_ends), (b, b_ends))]
            groups.append("|".join(",".join(map(str, side)) for side in sides))
        found.append((len(a), len(b), len(cuts), links, hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(link for _, _, _, links, _ in found for link in links)
    highest: Counter = Counter()
    for (_, b), n in counts.items():
        highest[b] = max(highest[b], n)
    return [
        (a, b, g, len(links), sum(counts[k] == highest[k[1]] for k in links), sum(counts[k] for k in links), digest)
        for a, b, g, links, digest in found
    ]


def test_links_equal_all_overlaps(spark, tokenizers):
    # Made-up texts: several scripts, spaces, marks of the tokenizers themselves, and repeated words.
    draw = random.Random(6)
    parts = ["the", " winter", "'s", "über", "  ", "\n", "😀", "日本語", "<|endoftext|>", "</s>", "12345", "ization", "\t", "naïve"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(120)]
    texts += [None, "", " ", "▁", "a ▁ b", "é", "\x00", "x" * 3000]
    table = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    expected = [(i, *row) for i, row in enumerate(plain_rows(texts, tokenizers))]
    for block_links in (alignment.BLOCK_LINKS, 50):
        assert sorted(map(tuple, alignment.align_documents(table, tokenizers, block_links).collect())) == expected
    groups = {r["doc_id"]: r["groups"] for r in alignment.token_groups(table, tokenizers).collect()}
    for doc_id, n_a, n_b, n_groups, *_, digest in expected:
        assert len(groups[doc_id]) == n_groups and sum(len(g["a"]) for g in groups[doc_id]) == n_a
        written = ";".join(f"{','.join(map(str, g['a']))}|{','.join(map(str, g['b']))}" for g in groups[doc_id])
        assert digest == (hashlib.sha256(written.encode()).hexdigest() if n_a else "")
    assert alignment.align_documents(table.where("false"), tokenizers).count() == 0


def test_windows_do_not_change_the_cuts():
    draw = np.random.default_rng(1)
    for share in (0.5, 0.02):
        ends = [np.flatnonzero(np.append(draw.random(4000) < share, True)) + 1 for _ in range(2)]
        whole = alignment.common_cuts(*ends)
        assert all((x == y).all() for x, y in zip(whole, alignment.common_cuts(*ends, window=3)))
        assert (ends[0][whole[0] - 1] == ends[1][whole[1] - 1]).all()
        assert len(whole[0]) == len(np.intersect1d(*ends))


def test_long_white_space_is_encoded_like_the_library(tokenizers):
    from tokenizers import Tokenizer

    from towerlens.llm.tokens import text_encoder

    reference = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    # Made-up: five million spaces before a word, and long runs of mixed blanks next to an end marker.
    for text in (" " * 5_000_000 + "word", "a" + "\t \n" * 9000 + "<|endoftext|>" + " " * 20_000 + "<|endoftext|>\n" + "　" * 15_000):
        assert list(text_encoder(tokenizers).encode(text)) == reference.encode(text, add_special_tokens=False).ids


def test_token_bytes_are_taken_at_once(tokenizers):
    # Looking tokens up one by one took a quarter of the time.
    aligner = alignment.token_aligner(tokenizers)
    ids = np.array(aligner._pieces.encode("naïve winters 日本"))
    assert b"".join(aligner._piece_bytes[ids].tolist()).decode() == " naïve winters 日本"
