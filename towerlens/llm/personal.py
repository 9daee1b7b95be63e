"""Personal data in texts: fixed patterns plus terms that give a person away.

Method: information-theoretic sanitisation (Sanchez and Batet, 2016). Entities
are the values found by the patterns (an e-mail address, a phone number, ...).
A term in the same text discloses an entity as far as the two share information:
their pointwise mutual information over the whole corpus, relative to the
information of the entity itself. Terms above the threshold are marked in every
text that holds the entity, and can be generalised to a placeholder or removed.
"""

from __future__ import annotations

import hashlib
import re
import string
from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from towerlens.llm.rows import map_rows, whole_texts
from towerlens.sources.sinks import cut_lineage

KINDS = ("email", "ip", "card", "phone")

# Share of an entity's information that a term may reveal before it is sanitised.
DISCLOSURE = 0.8
# Terms that a task counts before it hands the counts on.
TERMS_HELD = 300_000

# An e-mail address is a run of mailbox characters, then a host.
_MAILBOX = string.ascii_letters + string.digits + "._%+-"
_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# Only the first digit of a run can start an address, which keeps long runs of digits linear.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_WORD = re.compile(r"\w{3,}")


def _luhn(digits: str) -> bool:
    total = 0
    for place, digit in enumerate(map(int, reversed(digits))):
        total += digit if place % 2 == 0 else digit * 2 - 9 * (digit > 4)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses, looked for around every @ in time linear in the text."""
    at, done = text.find("@"), 0
    while at >= 0:
        start = done + len(text[done:at].rstrip(_MAILBOX))
        host = _HOST.match(text, at) if start < at else None
        done = host.end() if host else at + 1
        if host:
            yield start, done
        at = text.find("@", done)


def personal_spans(text: str) -> list[tuple[int, int, str]]:
    """``(start, end, kind)`` of every pattern match, by start and then by the order of ``KINDS``."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in _IP.finditer(text):
        # Leading zeros may be many; what follows them is short, or too large anyway.
        parts = [part.lstrip("0") for part in m.group().split(".")]
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in parts):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m.group().replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and _luhn(digits):
                found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 10 <= sum(c.isdigit() for c in m.group()) <= 15:
                found.append((m.start(), 3, m.end()))
    return [(start, end, KINDS[kind]) for start, kind, end in sorted(found)]


def _terms(text: str) -> Iterator[tuple[str, int, int]]:
    """Lower-case words of letters with their places."""
    return ((m.group().lower(), m.start(), m.end()) for m in _WORD.finditer(text) if m.group().isalpha())


def scan_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its pattern spans and, if it has any, its entities and terms.

    ``starts`` and ``ends`` of a term leave out its places inside an entity.
    """
    schema = (
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, "
        "base array<struct<start:int, rank:int, end:int, kind:string>>, entities array<string>, "
        "terms array<struct<term:string, starts:array<int>, ends:array<int>>>"
    )

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in rows:
            spans = personal_spans(text)
            kinds = [kind for _, _, kind in spans]
            terms: dict[str, tuple[list[int], list[int]]] = {}
            passed, inside = 0, 0
            for term, start, end in _terms(text) if spans else ():
                while passed < len(spans) and spans[passed][0] < end:
                    inside = max(inside, spans[passed][1])
                    passed += 1
                places = terms.setdefault(term, ([], []))
                if start >= inside:
                    places[0].append(start)
                    places[1].append(end)
            digest = hashlib.sha256(",".join(f"{k}:{a}:{b}" for a, b, k in spans).encode()).hexdigest()
            yield (
                *(doc_id, *map(kinds.count, KINDS), digest),
                [dict(start=a, rank=KINDS.index(k), end=b, kind=k) for a, b, k in spans],
                list({f"{k}:{text[a:b].lower()}" for a, b, k in spans}),
                [dict(term=term, starts=starts, ends=ends) for term, (starts, ends) in terms.items()],
            )

    return map_rows(whole_texts(docs), scan, schema, rows_per_batch=100)


def count_terms(docs: DataFrame) -> DataFrame:
    """``term, of_term``: the number of documents that hold each term."""

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        held: Counter = Counter()
        for _, text in rows:
            held.update({word.lower() for word in _WORD.findall(text) if word.isalpha()})
            if len(held) > TERMS_HELD:
                yield from held.items()
                held.clear()
        yield from held.items()

    counts = map_rows(whole_texts(docs), count, "term string, n long", rows_per_batch=10_000)
    return counts.groupBy("term").agg(F.sum("n").alias("of_term"))


def disclosing_terms(
    near: DataFrame,
    disclosure: float = DISCLOSURE,
    of_term: DataFrame | None = None,
    of_entity: DataFrame | None = None,
    total: int | None = None,
) -> DataFrame:
    """``entity, term`` pairs where the term reveals at least ``disclosure`` of the entity's information.

    ``near`` has one row per term in the context of an entity: ``entity, context,
    term``. ``of_term`` and ``of_entity`` (a key and its count) and ``total`` are the
    numbers of contexts that hold a term, an entity, and of all contexts; by default
    they are counted in ``near``.

    With N contexts, an entity in n of them carries log(N/n) of information. A
    term reveals log(p * N/n) of it, where p is the chance to meet the entity where
    the term stands. p is smoothed by one more context of the term, which holds
    the entity as often as any other. So a single meeting counts, and counts less
    than many.
    """
    met = near.select("entity", "context", "term").distinct()
    contexts = near.select("entity", "context").distinct()
    if of_term is None:
        of_term = met.groupBy("term").agg(F.count("*").alias("of_term"))
    if of_entity is None:
        of_entity = contexts.groupBy("entity").agg(F.count("*").alias("of_entity"))
    if total is None:
        total = contexts.count()
    both = met.groupBy("entity", "term").agg(F.count("*").alias("both"))
    shares = both.join(of_term, "term").join(of_entity, "entity").where(F.col("of_entity") < total)
    information = F.log(total / F.col("of_entity"))
    chance = (F.col("both") + F.col("of_entity") / total) / (F.col("of_term") + 1)
    return shares.where(F.log(chance) + information >= disclosure * information).select("entity", "term")


def widest_term(of_entity: int, total: int, disclosure: float = DISCLOSURE) -> float:
    """Contexts that a term can have at most and still disclose an entity of at most ``of_entity`` contexts."""
    return (of_entity**disclosure * total ** (1 - disclosure)) * (1 + 1 / max(total, 1)) * (1 + 1e-9) - 1


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Spans of personal data in every document.

    Returns ``doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans`` and
    ``n_terms``. ``spans`` lists ``kind:start:end`` in code points by start; kinds
    are the four patterns and ``term`` for words that disclose an entity of the same
    document. ``base_sha256`` is the SHA-256 of the pattern spans alone. Null texts
    count as empty; rows that share a ``doc_id`` each get a row.
    """
    found = cut_lineage(scan_documents(docs).withColumn("_row", F.monotonically_increasing_id()))
    # Entities that occur in the same documents meet the same terms, so they count as one.
    entities = found.select("_row", F.explode("entities").alias("value"))
    alike = entities.groupBy("value").agg(F.bit_xor(F.xxhash64("_row")).alias("entity"))
    holders = entities.join(alike, "value").select("_row", "entity").distinct()
    holders = cut_lineage(holders)
    of_entity = holders.groupBy("entity").agg(F.count("*").alias("of_entity"))
    total, most = found.count(), of_entity.agg(F.max("of_entity")).first()[0] or 0

    # Most words are too common to disclose anything, whatever they meet.
    words = found.select("_row", F.explode("terms").alias("w")).select("_row", "w.*")
    rare = count_terms(docs).where(F.col("of_term") <= widest_term(most, total))
    words = cut_lineage(words.join(rare, "term"))
    near = words.select("_row", "term").join(holders, "_row").select("entity", F.col("_row").alias("context"), "term")
    of_term = words.select("term", "of_term").distinct()
    disclosing = disclosing_terms(near, of_term=of_term, of_entity=of_entity, total=total)
    rank, kind = F.lit(len(KINDS)).alias("rank"), F.lit("term").alias("kind")
    places = F.transform("starts", lambda start, i: F.struct(start.alias("start"), rank, F.get("ends", i).alias("end"), kind))
    marked = (
        near.join(disclosing, ["entity", "term"])
        .select(F.col("context").alias("_row"), "term")
        .distinct()
        .join(words, ["_row", "term"])
        .groupBy("_row")
        .agg(F.flatten(F.collect_list(places)).alias("marks"))
    )
    spans = F.array_sort(F.concat("base", F.coalesce("marks", F.array().cast(found.schema["base"].dataType))))
    written = F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
    return found.join(marked, "_row", "left").select(
        *("doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256"),
        F.array_join(written, ",").alias("spans"),
        F.coalesce(F.size("marks"), F.lit(0)).alias("n_terms"),
    )


def sanitise(text: str, spans: str, generalise: bool = True) -> str:
    """The text with each span replaced by its kind in brackets, or removed."""
    done, parts = 0, []
    for span in filter(None, spans.split(",")):
        kind, start, end = span.split(":")
        if int(start) >= done:
            parts += [text[done : int(start)], f"[{kind}]" * generalise]
        done = max(done, int(end))
    return "".join(parts) + text[done:]
