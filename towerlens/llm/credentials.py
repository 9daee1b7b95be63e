"""Secrets in texts, told apart from widely copied examples by who owns them.

Method: corpus-wide ownership frequency. Every candidate value is hashed and
counted by the distinct repositories and owners it occurs in. A value that many
owners share is a copied example; one that stays with a few is a live-looking
credential, and its value is marked as such. Everything is DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from towerlens.sources.sinks import cut_lineage

# Kind, pattern, capturing group of the value, and characters that it needs at least.
PATTERNS = [
    (
        "assign",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        1,
        8,
    ),
    # Runs that are too short can't contain a long enough one, so these two ask for the length directly.
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"(?<![0-9a-f])[0-9a-f]{32,}", 0, 32),
]

# A value found with at least this many owners is an example, not a credential.
EXAMPLE_OWNERS = 5


# Characters of a text that are searched for a place at a time.
CHUNK = 4096

# Elements that a running total copies at a time, so that long arrays stay cheap.
_SCANNED_TOGETHER = 256


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it is looked at."""
    return F.transform(F.array(value), use)[0]


def _running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Running total of an array of integers, block by block."""
    none, size = F.array().cast("array<int>"), _SCANNED_TOGETHER

    def one(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(F.when(F.size(done) == 0, value).otherwise(combine(F.try_element_at(done, F.lit(-1)), value))))

    def block(done: Column, values: Column) -> Column:
        shifted = _with(F.try_element_at(done, F.lit(-1)), lambda last: F.transform(values, lambda value: combine(last, value)))
        return F.when(F.size(done) == 0, values).otherwise(F.concat(done, shifted))

    def cut(whole: Column) -> Column:
        starts = F.sequence(F.lit(1), F.greatest(F.size(whole), F.lit(1)), F.lit(size))
        return F.transform(starts, lambda start: F.aggregate(F.slice(whole, start, size), none, one))

    return F.aggregate(_with(values, cut), none, block)


def _spans(text: Column, kind: int) -> Column:
    """All matches of one pattern as ``start, rank, end, kind, value``.

    Spark gives the matches and the texts between them; their lengths add up to the places.
    """
    name, pattern, group, least = PATTERNS[kind]
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,value:string>>")
    parts = F.arrays_zip(
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("value"),
        F.split(text, pattern, -1).alias("gap"),
    )

    def span(match: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(match["whole"])).alias("start"),
            F.lit(kind).alias("rank"),
            end.alias("end"),
            F.lit(name).alias("kind"),
            match["value"].alias("value"),
        )

    def placed(matches: Column) -> Column:
        lengths = F.transform(matches, lambda m: F.length(m["gap"]) + F.length(m["whole"]))
        return F.zip_with(matches, _running(lengths, lambda a, b: a + b), span)

    # The text after the last match is a gap without a match.
    matches = F.filter(parts, lambda m: m["whole"].isNotNull())
    spans = F.filter(_with(matches, placed), lambda s: F.length(s["value"]) >= least)
    return F.when(text.rlike(pattern), spans).otherwise(none)


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _judged(docs: DataFrame, repository: str, owner: str, example_owners: int) -> DataFrame:
    """``doc_id, text_key, base, live, n_live, n_example, owners, repositories`` per document, with the spans as arrays."""
    text = F.coalesce("text", F.lit(""))
    base = F.array_sort(F.concat(*[_spans(text, k) for k in range(len(PATTERNS))]))
    found = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.md5(text)).alias("text_key"),
        F.col(repository).alias("repository"),
        F.col(owner).alias("owner"),
        base.alias("base"),
    )
    found = cut_lineage(found.withColumn("_row", F.monotonically_increasing_id()))

    # Pre-aggregated per repository and owner, so that a value which fills the corpus is never gathered in one task.
    # A repository without owner stands for itself.
    candidates = found.select("_row", "repository", "owner", F.explode("base").alias("span"))
    candidates = candidates.withColumn("value", F.unhex(F.sha2("span.value", 256)))
    nobody = F.col("owner").isNull()
    holder = F.when(nobody, F.col("repository").cast("string")).otherwise(F.col("owner").cast("string"))
    places = candidates.select("value", "repository", nobody.alias("nobody"), holder.alias("holder")).distinct()
    per_owner = places.groupBy("value", "nobody", "holder").agg(F.count("*").alias("repositories"))
    ownership = per_owner.groupBy("value").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    few_owners = F.col("owners") < example_owners
    live = F.struct(
        (F.col("span.end") - F.length("span.value")).alias("start"),
        F.lit(len(PATTERNS)).alias("rank"),
        F.col("span.end").alias("end"),
        F.lit("live").alias("kind"),
        F.col("span.value").alias("value"),
    )
    verdicts = (
        candidates.join(ownership, "value")
        .groupBy("_row")
        .agg(
            F.count_if(few_owners).alias("n_live"),
            F.count_if(~few_owners).alias("n_example"),
            F.array_sort(F.collect_set(F.when(few_owners, live))).alias("live"),
            F.array_sort(F.collect_list(F.struct("span.start", "span.rank", "owners", "repositories"))).alias("held"),
        )
    )
    none = F.array().cast(found.schema["base"].dataType)
    return found.join(verdicts, "_row", "left").select(
        *("doc_id", "text_key", "base"),
        F.coalesce("live", none).alias("live"),
        F.coalesce("n_live", F.lit(0)).alias("n_live"),
        F.coalesce("n_example", F.lit(0)).alias("n_example"),
        *[F.coalesce(F.col(f"held.{count}"), F.array().cast("array<long>")).alias(count) for count in ("owners", "repositories")],
    )


def find_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """Secrets of every document and whether they look live.

    Returns ``doc_id, n_assign, n_access, n_hex, base_sha256, spans`` and
    ``n_live, n_example, owners, repositories``. ``spans`` lists ``kind:start:end`` in code points by
    start; kinds are the three patterns, and ``live`` for the value of a
    credential that fewer than ``example_owners`` owners have. ``base_sha256`` is the
    SHA-256 of the pattern spans alone. ``owners`` and ``repositories`` tell for each pattern
    span how many have its value. Null texts count as empty, and a repository without
    owner as an owner of its own; rows that share a ``doc_id`` each get a row.
    """

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return _judged(docs, repository, owner, example_owners).select(
        "doc_id",
        *[count(kind) for kind, *_ in PATTERNS],
        F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
        _written(F.array_sort(F.concat("base", "live"))).alias("spans"),
        "n_live",
        "n_example",
        "owners",
        "repositories",
    )


def redact_live_secrets(
    docs: DataFrame, repository: str = "doc_id", owner: str = "source", example_owners: int = EXAMPLE_OWNERS
) -> DataFrame:
    """The documents with every live-looking value replaced by ``[secret]``; all columns and rows stay.

    ``n_chars``, where there is such a column, follows the new text.
    """
    judged = _judged(docs, repository, owner, example_owners).where(F.size("live") > 0)
    spans = judged.groupBy(F.col("text_key").alias("_text_key")).agg(F.any_value("live").alias("_live"))
    text = F.col("text")

    # Spans may overlap, so each begins no earlier than where all before it have ended.
    def redacted(chunks: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            first = F.floor(start / CHUNK).cast("int")
            near = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
            return F.substring(F.array_join(near, ""), start - first * CHUNK + 1, F.greatest(end - start, F.lit(0)))

        def piece(span: Column, done: Column) -> Column:
            mark = F.when(span["start"] >= done, F.lit("[secret]")).otherwise("")
            return F.concat(between(done, F.greatest(span["start"], done)), mark)

        def joined(ends: Column) -> Column:
            before = F.concat(F.array(F.lit(0)), F.slice(ends, 1, F.size(ends) - 1))
            return F.concat(F.array_join(F.zip_with("_live", before, piece), ""), between(F.element_at(ends, -1), F.length(text)))

        return _with(_running(F.col("_live.end"), F.greatest), joined)

    clean = _with(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), redacted)
    joined = docs.withColumn("_text_key", F.unhex(F.md5("text"))).join(spans, "_text_key", "left")
    out = joined.withColumn("text", F.when(F.col("_live").isNotNull(), clean).otherwise(text))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        out = out.withColumn("n_chars", F.when(F.col("_live").isNotNull(), length).otherwise(F.col("n_chars")))
    return out.select(docs.columns)
