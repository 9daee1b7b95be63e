"""Corpus operators on small tables with odd rows, against plain versions of the same rules."""

from __future__ import annotations

import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from towerlens.llm import chat, credentials, fingerprints, neardup, nearest, packing, pages, personal, pieces, quality, queries
from towerlens.llm.tokens import text_encoder

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, node string, live string"

# Invented sentences; the copies differ from the first in one word.
WORDS = [f"word{i}" for i in range(60)]
COPY = " ".join([*WORDS[:30], "changed", *WORDS[31:]])


@pytest.fixture(scope="module")
def tokenizers() -> str:
    return os.environ["TOKENIZER_DIR"]


def documents(spark, texts: list[str | None], first: int = 1):
    rows = [(first + i, t, "en", f"s{i % 7}", len(t or ""), "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="module")
def odd(spark):
    texts = [None, "", " \n\t", "a", " ".join(WORDS), COPY, " ".join(WORDS).upper(), "é 😀 " * 4000, "one two three four"]
    docs = documents(spark, texts)
    return docs.union(docs.where("doc_id = 5")).union(spark.createDataFrame([(None, "no id", None, None, None, None, None)], DOC_SCHEMA))


def test_packing_cuts_and_places_every_piece_once(spark, odd, tokenizers):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    rows = packing.pack_documents(odd, tokenizers).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd.collect()}
    for doc_id in set(texts) - {5}:
        own = sorted((r for r in rows if r["doc_id"] == doc_id), key=lambda r: r["piece"])
        ids = [i for r in own for i in r["token_ids"]]
        assert ids == [*reference.encode(texts[doc_id], add_special_tokens=False).ids, packing.END_OF_DOCUMENT]
        assert [r["start"] for r in own] == [sum(x["length"] for x in own[:i]) for i in range(len(own))]
        assert all(r["length"] == 1024 for r in own[1:])
    by_sequence: dict[int, list] = {}
    for r in rows:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024


def test_added_tokens_are_single_ids(tokenizers):
    from tokenizers import Tokenizer

    reference = Tokenizer.from_file(os.path.join(tokenizers, "byte_bpe_50k.json"))
    # Made-up texts that hold the end marker, whole and broken.
    for text in ("end <|endoftext|> next", "<|endoftext|><|endoftext|>\n\n a", "x  <|endoftext|>", "<|endoftext| >", "é<|endoftext|>é"):
        assert list(text_encoder(tokenizers).encode(text)) == reference.encode(text, add_special_tokens=False).ids


def test_plan_stays_close_to_the_bound():
    lengths = np.random.default_rng(0).integers(1, 1025, 5000)
    counts = dict(zip(*(x.tolist() for x in np.unique(lengths, return_counts=True))))
    used = sum(repeats for _, repeats in packing.plan_sequences(counts))
    assert used <= 1.01 * lengths.sum() / 1024 + 1


def test_fingerprints_tell_edits_from_neighbours(spark, odd):
    ordered = [r["text"] or "" for r in odd.orderBy("doc_id").collect() if r["doc_id"] is not None]
    rows = {r["doc_id"]: r for r in fingerprints.fingerprint_half_edits(odd).collect()}
    assert fingerprints.fingerprint_half_edits(odd).count() == odd.count()
    text, after = ordered[3], ordered[4]
    half = len(text) // 2
    edited = text[: len(text) - half] + after[:half]
    assert rows[4]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    mark = fingerprints.fingerprint
    assert mark("abc" * 50) == mark("abc" * 50) and fingerprints.likeness(mark(""), mark("")) == 1
    long = " ".join(f"{i}th" for i in range(900))
    assert fingerprints.likeness(mark(long), mark(long[:2000] + "!" + long[2000:])) > 0.8
    assert fingerprints.likeness(mark(long), mark(long[::-1])) < 0.2


def test_near_duplicates_match_all_pairs(spark, odd):
    rows = odd.collect()
    sets = [set(neardup.shingle_set(r["text"] or "").tolist()) for r in rows]
    component = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 75 * len(a | b):
                    component[i] = component[j] = min(component[i], component[j])
    expected = sorted((str(r["doc_id"]), len(s), str(rows[c]["doc_id"])) for r, s, c in zip(rows, sets, component))
    found = neardup.near_duplicates(odd).collect()
    assert sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"])) for r in found) == expected
    assert neardup.keep_one_of_each(odd).columns == odd.columns


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    """Copies edited at random, many of them just under the asked overlap, in buckets of several blocks."""
    monkeypatch.setattr(neardup, "BLOCK", 7)
    draw = random.Random(5)
    texts = []
    for _ in range(90):
        words = [f"w{i}" for i in range(80)]
        for _ in range(draw.choice([1, 2, 3])):
            words[draw.randrange(80)] = f"x{draw.random()}"
        texts.append(" ".join(words))
    sets = [set(neardup.shingle_set(t).tolist()) for t in texts]
    component = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            near = [component[j] for j, b in enumerate(sets) if 100 * len(a & b) >= 75 * len(a | b)]
            component[i] = min(near)
    found = neardup.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r["component_id"] for r in found] == [found[c]["doc_id"] for c in component]
    assert len(set(component)) > 1


def test_chain_of_copies_is_one_component(spark):
    """Neighbours overlap by more than 75 %, the ends of the chain share nothing."""
    texts = [" ".join(f"w{i}" for i in range(start, start + 120)) for start in range(0, 300, 10)]
    found = neardup.near_duplicates(documents(spark, texts)).collect()
    assert {r["component_id"] for r in found} == {1} and sum(r["kept"] for r in found) == 1


def test_copies_are_dropped_by_row(spark):
    # Made-up rows: two texts share a doc_id, and copies stand without one.
    original, clean = " ".join(WORDS), "a text of its own that nobody has ever copied"
    docs = documents(spark, [original, COPY, clean, COPY + " end", original + " end"])
    docs = docs.withColumn("doc_id", F.expr("CASE WHEN doc_id = 3 THEN 2 WHEN doc_id > 3 THEN NULL ELSE doc_id END"))
    assert sorted((r["doc_id"], r["text"]) for r in neardup.keep_one_of_each(docs).collect()) == [(1, original), (2, clean)]


def test_personal_data(spark):
    # Made-up contact data; the card number is the usual test number.
    text = "write to ann.lee@mail.example.org, call +44 (20) 7946-0958 from 10.0.0.255 not 300.1.1.1, card 4111 1111 1111 1111"
    row = personal.find_personal_data(documents(spark, [text, None])).orderBy("doc_id").first()
    assert (row["n_email"], row["n_ip"], row["n_card"], row["n_phone"]) == (1, 1, 1, 1)
    assert row["base_sha256"] == hashlib.sha256(row["spans"].encode()).hexdigest()
    assert personal.sanitise(text, row["spans"]).startswith("write to [email], call [phone] from [ip] not 300")


def test_addresses_equal_their_plain_patterns():
    """Made-up strings of the characters that matter, and long runs that a backtracking search would not finish."""
    email = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
    ip = re.compile(r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
    made = random.Random(2)
    for _ in range(20_000):
        text = "".join(made.choices("aB1.-@@ é+", k=20))
        assert [s[:2] for s in personal.personal_spans(text) if s[2] == "email"] == [m.span() for m in email.finditer(text)]
        text = "".join(made.choices("12..  a", k=20))
        wanted = [m.span() for m in ip.finditer(text) if max(map(int, m.group().split("."))) <= 255]
        assert [s[:2] for s in personal.personal_spans(text) if s[2] == "ip"] == wanted
    assert personal.personal_spans("a" * 500_000 + "@ " + "1" * 500_000) == []
    # Leading zeros don't count, however many there are.
    assert personal.personal_spans("1" * 5000 + ".1.1.1") == []
    assert [s[:2] for s in personal.personal_spans("0" * 5000 + "7.1.1.1") if s[2] == "ip"] == [(0, 5007)]


def test_cards_and_phones_equal_their_plain_patterns():
    """Made-up strings of digits and the signs between them."""
    made = random.Random(4)

    def luhn(digits: str) -> bool:
        doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
        return sum(d // 10 + d % 10 for d in doubled) % 10 == 0

    found = 0
    for _ in range(20_000):
        text = "".join(made.choices("0123456789 -+(.x", [9] * 10 + [4, 4, 2, 1, 1, 0.4], k=50))
        cards = [m.span() for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text) if 14 <= len(d := re.sub("[ -]", "", m.group())) <= 19 and luhn(d)]
        phones = [m.span() for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text) if 10 <= len(re.sub(r"\D", "", m.group())) <= 15]
        spans = personal.personal_spans(text)
        assert [s[:2] for s in spans if s[2] == "card"] == cards and [s[:2] for s in spans if s[2] == "phone"] == phones
        found += len(cards) + len(phones)
    assert found > 1000


def test_terms_that_disclose_an_entity(spark):
    # Made-up: "harlequin" only ever stands by one address, "contact" by all of them.
    near = [("email:a@b.c", f"c{i}", term) for i in range(4) for term in ("harlequin", "contact")]
    near += [(f"email:{i}@x.y", f"d{i}", "contact") for i in range(40)]
    found = personal.disclosing_terms(spark.createDataFrame(near, "entity string, context string, term string"))
    assert [tuple(r) for r in found.collect()] == [("email:a@b.c", "harlequin")]


def test_terms_are_found_anywhere_in_the_text(spark):
    # Made-up people: one is named a sentence away from an address in one text, one in two texts.
    texts = [f"The report of the week was sent to the office. Ask for more at desk{i}@mail.example.org today." for i in range(60)]
    texts += ["Harlequin wrote the report of the week. It was sent to the office. Ask for more at hq@mail.example.org today."]
    texts += [f"The office sent the report {x}. Ask for more at pr@mail.example.org, not today but when Pierrot is there." for x in "ab"]
    texts += ["The week of the office has nobody to ask for, and Columbine is there."]
    found = {r["doc_id"]: r for r in personal.find_personal_data(documents(spark, texts)).collect()}
    assert personal.sanitise(texts[60], found[61]["spans"]).startswith("[term] ")
    assert all(f"term:{texts[i].index('Pierrot')}:" in found[i + 1]["spans"] for i in (61, 62))
    assert found[1]["n_terms"] == found[64]["n_terms"] == 0


def test_secrets_by_ownership(spark):
    # Made-up credentials: the first is copied by many sources, the second belongs to one.
    copied, own = "deadbeef" * 5, "0123abcd" * 5
    texts = [f'é token = "{copied}"' for _ in range(7)] + [f"password: {own} end", "secret: token: abcdefgh1", None]
    docs = documents(spark, texts)
    found = {r["doc_id"]: r for r in credentials.find_secrets(docs).collect()}
    assert found[1]["spans"] == "assign:2:51,hex:11:51" and found[1]["n_live"] == 0
    assert found[8]["spans"] == "assign:0:50,hex:10:50,live:10:50"
    assert found[9]["spans"] == "" and found[10]["base_sha256"] == hashlib.sha256(b"").hexdigest()
    clean = {r["doc_id"]: r for r in credentials.redact_live_secrets(docs).collect()}
    assert clean[8]["text"] == "password: [secret] end" and clean[8]["n_chars"] == len(clean[8]["text"])
    assert clean[1]["text"] == texts[0] and clean[10]["text"] is None and clean[8]["live"] == "y"
    assert (found[1]["owners"], found[1]["repositories"]) == ([7, 7], [7, 7]) and found[8]["owners"] == [1, 1]
    # Without a source every document owns itself, so what many of them hold is an example too.
    assert credentials.find_secrets(docs.withColumn("source", F.lit(None).cast("string"))).where("n_live > 0").count() == 1


def test_secrets_equal_their_plain_patterns(spark):
    """Made-up strings of the parts that matter, and one text with very many hashes."""
    made = random.Random(7)
    parts = ["password", "API_key", "apikey", "Token", '"', "'", " ", ":", "=", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "deadbeef", "é", "\n", "x/"]
    texts = ["".join(made.choices(parts, k=25)) for _ in range(1500)] + [" é ".join(f"{made.getrandbits(160):040x}" for _ in range(20_000))]
    plain = {
        "assign": (r"""(?:(?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
        "access": (r"AKIA[A-Z0-9]+", 0, 16),
        "hex": (r"[0-9a-f]+", 0, 32),
    }
    found = {r["doc_id"]: r for r in credentials.find_secrets(documents(spark, texts)).collect()}
    redacted = {r["doc_id"]: r["text"] for r in credentials.redact_live_secrets(documents(spark, texts[-1:])).collect()}
    for doc_id, text in enumerate(texts, 1):
        spans = [
            (m.start(), rank, m.end(), kind)
            for rank, (kind, (pattern, group, least)) in enumerate(plain.items())
            for m in re.finditer(pattern, text)
            if len(m.group(group)) >= least
        ]
        written = ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in sorted(spans))
        assert found[doc_id]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
    assert redacted[1] == " é ".join(["[secret]"] * 20_000)


def test_factorisation_machine_learns_from_text():
    prose = [" ".join(np.random.default_rng(i).permutation(WORDS)[:30]) for i in range(200)]
    junk = [" ".join(f"{w}###" for w in p.split()) for p in prose]
    rows = [quality.text_features(t) for t in prose + junk]
    labels = np.array([1.0] * 200 + [0.0] * 200)
    train = np.arange(400) % 5 > 0
    machine = quality.FactorisationMachine().fit([r for r, t in zip(rows, train) if t], labels[train])
    held = [(machine.score(*r) >= 0.5) == y for r, y, t in zip(rows, labels, train) if not t]
    assert np.mean(held) > 0.95
    index, value = rows[0]
    v = machine.factors[index] * value[:, None]
    pairs = sum(float(v[i] @ v[j]) for i in range(len(v)) for j in range(i))
    assert machine.margin(index, value) == pytest.approx(float(machine.weights[index] @ value) + pairs)


def test_quality_scores_cover_odd_rows(spark, odd):
    labels = spark.createDataFrame([(5, 1, 0), (6, 0, 0), (6, 0, 0), (None, 1, 0)], "doc_id long, quality int, toxic int")
    rows = quality.score_quality(odd, labels).collect()
    assert len(rows) == odd.count() and all(0 <= r["score"] <= 1 for r in rows)


def test_pieces_match_the_library_and_decode(spark, odd, tokenizers):
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(tokenizers, pieces.MODEL_FILE))
    encoded = pieces.encode_documents(odd, tokenizers)
    texts = sorted(r["text"] or "" for r in odd.collect())
    assert sorted(r["text"] for r in pieces.decode_documents(encoded, tokenizers).collect()) == texts
    encoder = pieces.piece_encoder(os.path.join(tokenizers, pieces.MODEL_FILE))
    for text in [*texts, "ab" * 300, "=" * 200, " " * 70 + "x", "a\n\tb  c"]:
        assert encoder.encode(text).tolist() == model.encode(text)


def test_piece_query_returns_ids_that_decode_to_every_text(spark, small_dir, tokenizers):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    encoded = queries.encode_pieces(spark, small_dir)
    assert {r["doc_id"]: r["text"] for r in pieces.decode_documents(encoded, tokenizers).collect()} == texts
    assert encoded.where("size(piece_ids) <> n_ids").isEmpty()


def test_main_text(spark):
    # A made-up page with everything that is not its article.
    html = (
        "<html><head><title>T</title><style>p{}</style></head><body class='has-sidebar'><nav><a>Home</a> <a>News</a></nav>"
        "<div class='ad'>Buy this very good thing now or never again</div><article><h1>A &amp; B</h1><p>First\n  line<br>"
        "goes <b>o</b>n.<p>Second.<script>var x='</p>';</script><aside>More news</aside></article>"
        "<section id='comments'><p>I like it very much indeed</p></section><footer>&copy; us</footer></body></html>"
    )
    table = spark.createDataFrame([(1, "u", html, 0), (2, "v", None, 0), (3, None, "", 0)], "page_id long, url string, html string, text int")
    found = {r["page_id"]: r for r in pages.extract_main_text(table).collect()}
    assert found[1]["text"] == "A & B\nFirst line goes on.\nSecond."
    assert found[2]["text"] == found[3]["text"] == "" and found[1]["n_chars"] == len(found[1]["text"])


def test_blocks_inside_an_article_do_not_split_it():
    # Made-up pages with a long aside, advert or form between the parts of the article.
    for before, after in ((20, 100), (200, 20), (3, 3)):
        for block in ("<aside>{}</aside>", "<div class='ad'><p>{}</p></div>", "<form><p>{}<p>{}</form>"):
            parts = " ".join(WORDS * 4)[: before * 6], " ".join(WORDS * 4)[: after * 6]
            inner = block.replace("{}", "buy " * 300)
            html = f"<body><nav>Home</nav><article><p>{parts[0]}</p>{inner}<p>{parts[1]}</p></article><footer>us</footer></body>"
            assert pages.main_text(html, {}) == "\n".join(p.strip() for p in parts)


def test_wrappers_and_headings_do_not_hide_an_article(spark):
    # Made-up pages: names that only resemble boilerplate, and a wrapper with more comments than article.
    article = "<article><h2 id='related-work'>Work</h2><p>One two three.</p><h2 id='share'>Shares</h2><p>Four five.</p></article>"
    wanted = "Work\nOne two three.\nShares\nFour five."
    comments = f"<section class='comments'><article>{'I like it. ' * 50}</article></section>"
    wrapped = f"<div class='content has-sidebar'>{article}</div>", f"<form>{article}</form>", f"<div class='wrap'>{article}{comments}</div>"
    table = [(i, "u", f"<body>{body}</body>") for i, body in enumerate(wrapped)]
    table += [(9, "u", "<body><div class='wrap'><p>No article here.</p></div></body>")]
    found = pages.extract_main_text(spark.createDataFrame(table, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"] for r in found} == {0: wanted, 1: wanted, 2: wanted, 9: "No article here."}


def test_compound_names_are_boilerplate():
    # Made-up pages with the usual names of adverts, notices and comments, with and without an article element.
    inside = "".join(f"<div class='{name}'><p>{'Buy this now. ' * 9}</p></div>" for name in ("ad-slot", "share-buttons", "cookie-notice", "box_promo"))
    after = "<section class='comments-list'><article>I like it.</article></section><div class='site-footer'>us</div>"
    for open_tag, close_tag in (("<article>", "</article>"), ("<div class='post-body has-sidebar'>", "</div>")):
        html = f"<body><div class='site-header'>Daily</div>{open_tag}<h1 class='ad-hoc'>One</h1><p>Two.</p>{inside}<p>Three.</p>{close_tag}"
        html += f"<div class='post-comments'><p>{'Me too. ' * 9}</p></div>{after}</body>"
        assert pages.main_text(html, {}) == "One\nTwo.\nThree."
    # A wrapper whose name has such a part keeps its article.
    assert pages.main_text("<div class='page-with-sidebar'><article><p>One two.</p></article></div>", {}) == "One two."


def test_unclosed_tags_take_linear_time():
    # Made-up: hundreds of thousands of tags that never end.
    for text in ("<a " * 300_000, "<p>x</p>" + "<!" * 300_000, "<script " * 100_000):
        start = time.perf_counter()
        pages.main_text(text, {})
        assert time.perf_counter() - start < 10


def test_nearest_vectors_match_all_products(spark):
    random = np.random.default_rng(2)
    points = [random.normal(size=8).round(2).tolist() for _ in range(300)] + [[0.5] * 8] * 20
    rows = [(i, p, i) for i, p in enumerate(points)] + [(900, None, 0), (950, [float("nan")] * 8, 0), (None, points[0], 0), (1000, [], 0), (1050, [9.0] * 9, 0)]
    vectors = nearest.integer_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int"))
    found = sorted(tuple(r) for r in nearest.top_inner_products(vectors, vectors.where("vec_id % 50 = 0")).collect())
    whole = np.floor(np.array(points, np.float32).astype(float) * 256).astype(int)
    expected = []
    for q in range(0, len(points), 50):
        scores = whole @ whole[q]
        best = sorted((i for i in range(len(points)) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected += [(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)]
    assert found == expected
    assert nearest.top_inner_products(vectors, vectors.where("vec_id < 0")).count() == 0


def test_vectors_go_only_to_groups_that_need_them(spark, monkeypatch):
    monkeypatch.setattr(nearest, "QUERIES_TOGETHER", 20)
    random = np.random.default_rng(4)
    centres = random.normal(size=(20, 16))
    points = (centres[np.arange(4000) % 20] + random.normal(size=(4000, 16)) / 30).tolist()
    table = spark.createDataFrame(list(enumerate(points)), "vec_id long, embedding array<double>")
    vectors = nearest.integer_vectors(table)
    queries = vectors.where("vec_id % 13 = 0")
    seekers, copies = nearest.copies_for_groups(vectors, queries, 5)
    groups = seekers.select("group").distinct().count()
    assert groups > 10 and copies.count() < groups * 4000 / 3
    whole = np.floor(np.array(points) * 256).astype(int)
    expected = set()
    for q in range(0, 4000, 13):
        scores = whole @ whole[q]
        best = sorted((i for i in range(4000) if i != q), key=lambda i: (-scores[i], i))[:5]
        expected |= {(q, n + 1, i, int(scores[i])) for n, i in enumerate(best)}
    assert {tuple(r) for r in nearest.top_inner_products(vectors, queries).collect()} == expected


def test_conversations_become_legal(spark, monkeypatch):
    # Made-up chat turns with repeated, missing and unknown roles.
    turns = [("a", i, r, f"t{i}", "k") for i, r in enumerate(["user", "user", "tool", "assistant", "system", None, "User", "assistant"])]
    turns += [("b", 0, "assistant", "<|user|>", "k"), ("b", 0, "assistant", "<|user|>", "k"), (None, None, "user", None, "k")]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string, place string")
    rendered = {}
    for block in (512, 3):
        monkeypatch.setattr(chat, "BLOCK_TURNS", block)
        rows = chat.format_conversations(table).orderBy("conv_id", "place").collect()
        for name in ("a", "b", None):
            text = "".join(r["rendered"] for r in rows if r["conv_id"] == name)
            marks = re.findall(r"<\|(\w+)\|>", text)
            roles = marks[::2]
            assert set(marks[1::2]) == {"end"} and all(b in chat.FOLLOWS[a] for a, b in zip(["", *roles], roles))
            assert rendered.setdefault(name, text) == text
    assert rendered["b"] == "<|user|>\n<|end|>\n<|assistant|>\n< |user|><|end|>\n"


def test_turns_without_keys_are_cut_into_blocks(spark):
    # Made-up turns that name neither their conversation nor their number.
    turns = [(None, None, "user", f"t{i:04}") for i in range(2000)] + [("a", 1, "user", f"t{i:04}") for i in range(2000)]
    table = spark.createDataFrame(turns, "conv_id string, turn int, role string, text string")
    sizes = chat.turns_in_blocks(table).groupBy("conv_id", "block").count().collect()
    assert max(r["count"] for r in sizes) <= chat.BLOCK_TURNS
    for name in (None, "a"):
        rows = [r for r in chat.format_conversations(table).orderBy("place").collect() if r["conv_id"] == name]
        text = "".join(r["rendered"] for r in rows)
        assert text == "<|user|>\n" + "\n\n".join(f"t{i:04}" for i in range(2000)) + "<|end|>\n"


def test_empty_tables(spark, tokenizers):
    docs = documents(spark, ["x"]).where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for result in (
        packing.pack_documents(docs, tokenizers),
        fingerprints.fingerprint_half_edits(docs),
        neardup.near_duplicates(docs),
        personal.find_personal_data(docs),
        credentials.find_secrets(docs),
        quality.score_quality(docs, labels),
        pieces.encode_documents(docs, tokenizers),
        pages.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")),
        chat.format_conversations(spark.createDataFrame([], "conv_id long, turn int, role string, text string")),
        nearest.top_inner_products(*[spark.createDataFrame([], "vec_id long, vector array<double>")] * 2),
    ):
        assert result.count() == 0
