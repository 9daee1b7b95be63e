"""Data-contract checks for weekly batches.

A contract is a small table of rules (``quality_rules``): each names a scope,
a feature, a check and a textual threshold. Rules are configuration, so they
are read once into :class:`Rule` objects; every check then becomes column
expressions inside one grouped aggregate per batch period, and the per-rule
results are unpivoted with an exploded array of structs. No check rescans the
table per rule.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from towerlens.sources.tables import KPI_COLUMNS, distinct_periods, null_nan, with_period_facts

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)
INTEGER_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
FLOAT_TYPES = (T.FloatType, T.DoubleType, T.DecimalType)


@dataclass(frozen=True)
class Rule:
    rule_id: int
    scope: str
    feature: str
    check: str
    threshold: str
    slice_column: str | None = None
    slice_values: tuple[str, ...] | None = None

    @property
    def features(self) -> list[str]:
        return [f.strip() for f in self.feature.split(",") if f.strip() and f.strip() != "*"]

    def applies(self) -> Column:
        """Rows the rule applies to: all rows, or the rows of its slice."""
        if self.scope == "slice" and self.slice_column:
            return F.col(self.slice_column).isin(list(self.slice_values or ()))
        return F.lit(True)


def load_rules(rules: DataFrame) -> list[Rule]:
    """Read a contract table into rules (a few dozen rows of configuration)."""
    out = []
    for r in rules.orderBy("rule_id").collect():
        values = None
        if r["slice_values"] is not None:
            values = tuple(v for v in r["slice_values"].split(","))
        out.append(
            Rule(
                int(r["rule_id"]),
                r["scope"],
                r["feature"],
                r["check"],
                r["threshold"] if r["threshold"] is not None else "",
                r["slice_column"],
                values,
            )
        )
    return out


def _explode_rows(agg: DataFrame, keys: list[str], structs: list[Column]) -> DataFrame:
    if not structs:
        return None
    return agg.select(*keys, F.explode(F.array(*structs)).alias("_r")).select(*keys, "_r.*")


def _numeric(df: DataFrame, col: str) -> bool:
    return isinstance(df.schema[col].dataType, NUMERIC_TYPES)


def value(df: DataFrame, col: str) -> Column:
    """A feature's value with NaN read as NULL for floating columns."""
    if isinstance(df.schema[col].dataType, (T.FloatType, T.DoubleType)):
        return null_nan(col)
    return F.col(col)


# ---------------------------------------------------------------- schema-level checks


def column_types(df: DataFrame, rules: list[Rule], period: str | None = None) -> DataFrame:
    """Declared contract type against the stored type, with non-conforming value counts, per period if one is named."""
    keys = [period] if period else []
    spark = df.sparkSession
    type_rules = [r for r in rules if r.check == "type"]
    aggs, meta = [], []
    for r in type_rules:
        f, declared = r.feature, r.threshold.strip()
        if f not in df.columns:
            meta.append((r, "missing", False, None))
            continue
        dt = df.schema[f].dataType
        stored = dt.simpleString()
        if declared == "int" and isinstance(dt, INTEGER_TYPES):
            meta.append((r, stored, True, None))
        elif declared == "int" and isinstance(dt, FLOAT_TYPES):
            v = value(df, f)
            aggs.append(F.count_distinct(F.when(v.isNotNull() & (v != F.floor(v)), v)).alias(f"r{r.rule_id}"))
            meta.append((r, stored, True, f"r{r.rule_id}"))
        elif declared == "float" and isinstance(dt, NUMERIC_TYPES):
            meta.append((r, stored, True, None))
        elif declared == "str" and isinstance(dt, T.StringType):
            meta.append((r, stored, True, None))
        else:
            meta.append((r, stored, False, None))
    if period:
        agg = df.groupBy(period).agg(*aggs) if aggs else df.select(period).distinct()
    else:
        agg = df.agg(*aggs) if aggs else spark.range(1).select(F.lit(1).alias("_one"))
    structs = []
    for r, stored, ok, col in meta:
        off = F.col(col).cast("long") if col else F.lit(0).cast("long")
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                F.lit(r.feature).alias("feature"),
                F.lit(r.threshold).alias("declared"),
                F.lit(stored).alias("stored_type"),
                off.alias("offenders"),
                (F.lit(ok) & (off == 0)).alias("conforms"),
            )
        )
    if not structs:
        return spark.createDataFrame(
            [],
            f"{period} date, " * bool(period)
            + "rule_id bigint, feature string, declared string, stored_type string, offenders bigint, conforms boolean",
        )
    return _explode_rows(agg, keys, structs)


def named_columns(rules: list[Rule]) -> set[str]:
    named = set()
    for r in rules:
        named.update(r.features)
        if r.slice_column:
            named.add(r.slice_column)
    return named


def new_columns(df: DataFrame, rules: list[Rule]) -> DataFrame:
    """Columns of the data that the contract does not mention (a schema-only check)."""
    named = named_columns(rules)
    extra = [(c,) for c in df.columns if c not in named]
    return df.sparkSession.createDataFrame(extra, "column_name string")


# ---------------------------------------------------------------- per-period checks


def domains(df: DataFrame, rules: list[Rule], period: str) -> DataFrame:
    """Per period, values outside each rule's allowed list (null counts as outside)."""
    rs = [r for r in rules if r.check == "domain" and r.feature in df.columns]
    aggs, structs = [], []
    for r in rs:
        allowed = [v for v in r.threshold.split(",")]
        v = value(df, r.feature).cast("string")
        app = r.applies()
        aggs.append(F.array_sort(F.collect_set(F.when(app & ~v.isin(allowed), v))).alias(f"o{r.rule_id}"))
        aggs.append(F.count(F.when(app & v.isNull(), 1)).alias(f"n{r.rule_id}"))
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                F.col(f"o{r.rule_id}").alias("outside"),
                F.col(f"n{r.rule_id}").cast("long").alias("null_rows"),
            )
        )
    if not rs:
        return df.sparkSession.createDataFrame([], f"rule_id bigint, {period} date, outside array<string>, null_rows bigint")
    out = _explode_rows(df.groupBy(period).agg(*aggs), [period], structs)
    return out.filter((F.size("outside") > 0) | (F.col("null_rows") > 0)).select(
        "rule_id", period, "outside", "null_rows"
    )


COMPARISONS = {"lt": lambda a, b: a < b, "eq": lambda a, b: a == b, "gt": lambda a, b: a > b}


def distinctness(df: DataFrame, rules: list[Rule], period: str) -> DataFrame:
    """Per period, distinct values (null counted once) over all rows against an lt/eq/gt bound."""
    rs = [r for r in rules if r.check == "distinctness" and r.feature in df.columns]
    aggs, structs = [F.count(F.lit(1)).alias("_rows")], []
    for r in rs:
        op, bound = r.threshold.split(":", 1)
        v = value(df, r.feature)
        aggs.append(
            (F.count_distinct(v) + F.max(F.when(v.isNull(), 1).otherwise(0))).cast("long").alias(f"d{r.rule_id}")
        )
        d = F.col(f"d{r.rule_id}")
        ratio = F.when(d == 1, F.lit(0.0)).otherwise(d / F.col("_rows"))
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                d.alias("distinct_values"),
                F.col("_rows").cast("long").alias("rows"),
                ratio.alias("distinctness"),
                COMPARISONS[op.strip()](ratio, F.lit(float(bound))).alias("passed"),
            )
        )
    if not rs:
        return df.sparkSession.createDataFrame(
            [], f"rule_id bigint, {period} date, distinct_values bigint, rows bigint, distinctness double, passed boolean"
        )
    out = _explode_rows(df.groupBy(period).agg(*aggs), [period], structs)
    return out.select("rule_id", period, "distinct_values", "rows", "distinctness", "passed")


def parse_bounds(threshold: str) -> tuple[float | None, float | None]:
    lo, _, hi = threshold.partition(":")
    return (float(lo) if lo.strip() else None, float(hi) if hi.strip() else None)


def ranges(df: DataFrame, rules: list[Rule], period: str) -> DataFrame:
    """Per period and bound side, values beyond a rule's inclusive range, with the most extreme one."""
    rs = [r for r in rules if r.check == "range" and r.feature in df.columns and _numeric(df, r.feature)]
    aggs, structs = [], []
    for r in rs:
        lo, hi = parse_bounds(r.threshold)
        v = value(df, r.feature).cast("double")
        app = r.applies()
        for side, bound in (("min", lo), ("max", hi)):
            if bound is None:
                continue
            bad = app & ((v < bound) if side == "min" else (v > bound))
            aggs.append(F.count(F.when(bad, 1)).alias(f"c{r.rule_id}{side}"))
            ext = F.min(F.when(bad, v)) if side == "min" else F.max(F.when(bad, v))
            aggs.append(ext.alias(f"e{r.rule_id}{side}"))
            structs.append(
                F.struct(
                    F.lit(r.rule_id).cast("long").alias("rule_id"),
                    F.lit(r.feature).alias("feature"),
                    F.lit(side).alias("bound"),
                    F.col(f"c{r.rule_id}{side}").cast("long").alias("violations"),
                    F.col(f"e{r.rule_id}{side}").alias("extreme"),
                )
            )
    if not structs:
        return df.sparkSession.createDataFrame(
            [], f"rule_id bigint, feature string, {period} date, bound string, violations bigint, extreme double"
        )
    out = _explode_rows(df.groupBy(period).agg(*aggs), [period], structs)
    return out.filter(F.col("violations") > 0).select("rule_id", "feature", period, "bound", "violations", "extreme")


def presence(df: DataFrame, rules: list[Rule], period: str) -> DataFrame:
    """Per period, non-null share of each presence rule's feature on its rows or slice."""
    rs = [r for r in rules if r.check == "presence"]
    aggs, structs = [], []
    for r in rs:
        app = r.applies()
        present = value(df, r.feature).isNotNull() if r.feature in df.columns else F.lit(False)
        aggs.append(F.count(F.when(app, 1)).alias(f"a{r.rule_id}"))
        aggs.append(F.count(F.when(app & present, 1)).alias(f"p{r.rule_id}"))
        thr = float(r.threshold)
        rows, pres = F.col(f"a{r.rule_id}"), F.col(f"p{r.rule_id}")
        share = pres / rows
        failed = (share < thr) if thr <= 1 else (pres < thr)
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                rows.cast("long").alias("rows"),
                pres.cast("long").alias("present"),
                share.alias("share"),
                F.lit(thr).alias("threshold"),
                failed.alias("failed"),
            )
        )
    if not rs:
        return df.sparkSession.createDataFrame(
            [], f"rule_id bigint, {period} date, rows bigint, present bigint, share double, threshold double, failed boolean"
        )
    out = _explode_rows(df.groupBy(period).agg(*aggs), [period], structs)
    return out.filter(F.col("rows") > 0).select("rule_id", period, "rows", "present", "share", "threshold", "failed")


def extreme_outliers(df: DataFrame, columns: list[str], period: str, k: float = 3.0) -> DataFrame:
    """Per period and column, whether the min or max lies beyond mean +/- k sample deviations."""
    aggs, structs = [], []
    for i, c in enumerate(columns):
        v = null_nan(c)
        aggs += [
            F.avg(v).alias(f"m{i}"),
            F.stddev_samp(v).alias(f"s{i}"),
            F.min(v).alias(f"lo{i}"),
            F.max(v).alias(f"hi{i}"),
        ]
        m, s, lo, hi = F.col(f"m{i}"), F.col(f"s{i}"), F.col(f"lo{i}"), F.col(f"hi{i}")
        structs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                m.alias("mean"),
                s.alias("stddev"),
                lo.alias("min_value"),
                hi.alias("max_value"),
                F.coalesce(lo < m - k * s, F.lit(False)).alias("low_outlier"),
                F.coalesce(hi > m + k * s, F.lit(False)).alias("high_outlier"),
            )
        )
    return _explode_rows(df.groupBy(period).agg(*aggs), [period], structs)


def value_shares(df: DataFrame, feature: str, period: str) -> DataFrame:
    """Row count and share of each non-null value per period."""
    counts = df.filter(F.col(feature).isNotNull()).groupBy(period, F.col(feature).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(period)
    return counts.withColumn("total", F.sum("n").over(w)).withColumn("share", F.col("n") / F.col("total"))


def top_value(df: DataFrame, feature: str, period: str, limit: float = 0.5) -> DataFrame:
    """Commonest value per period (ties to the smallest value) and whether its share exceeds ``limit``."""
    counts = df.filter(F.col(feature).isNotNull()).groupBy(period, F.col(feature).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    per = counts.groupBy(period).agg(
        F.min_by(F.struct("value", "n"), F.struct((-F.col("n")).alias("k"), F.col("value").alias("v"))).alias("top"),
        F.sum("n").alias("nonnull_rows"),
    )
    share = F.col("top.n") / F.col("nonnull_rows")
    flag = (share > limit) if limit < 1 else (F.col("top.n") > limit)
    return per.select(
        period,
        F.col("top.value").cast("string").alias("top_value"),
        F.col("top.n").cast("long").alias("top_rows"),
        F.col("nonnull_rows").cast("long").alias("nonnull_rows"),
        share.alias("share"),
        flag.alias("flagged"),
    )


def share_drift(df: DataFrame, feature: str, period: str, limit: float = 0.1) -> DataFrame:
    """L-infinity distance between value shares of each period and the period before it.

    Periods are the distinct values of ``period`` in the table; values absent
    from one side have share 0. The value that moved most is reported, ties to
    the smallest value.
    """
    shares = value_shares(df, feature, period).select(period, "value", "share")
    pairs = distinct_periods(df, period).filter(F.col("_prev").isNotNull()).select(period, "_prev")
    pairs = F.broadcast(pairs)
    cur = shares.join(pairs.select(period), on=period).select(
        F.col(period).alias("_w"), "value", F.col("share").alias("s_cur"), F.lit(0.0).alias("s_prev")
    )
    prev = shares.withColumnRenamed(period, "_prev").join(pairs, on="_prev").select(
        F.col(period).alias("_w"), "value", F.lit(0.0).alias("s_cur"), F.col("share").alias("s_prev")
    )
    both = cur.unionByName(prev).groupBy("_w", "value").agg(F.sum("s_cur").alias("s_cur"), F.sum("s_prev").alias("s_prev"))
    both = both.withColumn("_d", F.abs(F.col("s_cur") - F.col("s_prev")))
    per = both.groupBy("_w").agg(
        F.min_by(
            F.struct("value", (F.col("s_cur") - F.col("s_prev")).alias("chg"), "_d"),
            F.struct((-F.col("_d")).alias("k"), F.col("value").alias("v")),
        ).alias("t"),
        F.max("_w").alias("_x"),
    )
    return per.select(
        F.col("_w").alias(period),
        F.col("t._d").alias("distance"),
        F.col("t.value").cast("string").alias("top_value"),
        F.col("t.chg").alias("top_change"),
        (F.col("t._d") > limit).alias("drifted"),
    )


def size_drift(df: DataFrame, period: str, lo: float = 0.9, hi: float = 1.2) -> DataFrame:
    """Row count of each period over the previous period's, flagged outside [lo, hi]."""
    counts = df.groupBy(period).agg(F.count(F.lit(1)).alias("rows"))
    w = Window.orderBy(period)
    out = counts.withColumn("previous_rows", F.lag("rows").over(w)).filter(F.col("previous_rows").isNotNull())
    ratio = F.col("rows") / F.col("previous_rows")
    return out.select(
        period,
        F.col("rows").cast("long").alias("rows"),
        F.col("previous_rows").cast("long").alias("previous_rows"),
        ratio.alias("ratio"),
        ((ratio < lo) | (ratio > hi)).alias("drifted"),
    )


def turnover(df: DataFrame, entity: str, period: str) -> DataFrame:
    """Entities present, appeared and disappeared per period against the period before.

    Periods are indexed once (a broadcast of the distinct periods); each
    entity's presence is then compared with its previous and next presence by
    lag/lead within the entity, so no period is compared with the whole table.
    The first period has null appeared and disappeared.
    """
    periods = distinct_periods(df, period).select(period, "_idx")
    present = df.filter(F.col(entity).isNotNull()).select(entity, period).distinct()
    present = present.join(F.broadcast(periods), on=period)
    w = Window.partitionBy(entity).orderBy("_idx")
    present = present.withColumn("_p", F.lag("_idx").over(w)).withColumn("_n", F.lead("_idx").over(w))
    appeared = F.when(F.col("_p").isNull() | (F.col("_p") != F.col("_idx") - 1), 1).otherwise(0)
    leaves = F.when(F.col("_n").isNull() | (F.col("_n") != F.col("_idx") + 1), 1).otherwise(0)
    here = present.groupBy("_idx").agg(F.count(F.lit(1)).alias("present"), F.sum(appeared).alias("appeared"))
    gone = present.groupBy((F.col("_idx") + 1).alias("_idx")).agg(F.sum(leaves).alias("disappeared"))
    out = periods.join(here, on="_idx", how="left").join(gone, on="_idx", how="left")
    first = F.col("_idx") == 1
    return out.select(
        period,
        "_idx",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"),
        F.when(first, None).otherwise(F.coalesce("appeared", F.lit(0))).cast("long").alias("appeared"),
        F.when(first, None).otherwise(F.coalesce("disappeared", F.lit(0))).cast("long").alias("disappeared"),
    )


def join_coverage(df: DataFrame, key: str, reference: DataFrame, ref_key: str, period: str, limit: float = 0.99) -> DataFrame:
    """Per period, the share of distinct keys found in a reference table."""
    keys = df.filter(F.col(key).isNotNull()).select(period, key).distinct()
    known = reference.select(F.col(ref_key).alias(key)).distinct().withColumn("_m", F.lit(1))
    j = keys.join(known, on=key, how="left")
    out = j.groupBy(period).agg(F.count(F.lit(1)).alias("cells"), F.count("_m").alias("matched"))
    share = F.col("matched") / F.col("cells")
    return out.select(
        period,
        F.col("cells").cast("long").alias("cells"),
        F.col("matched").cast("long").alias("matched"),
        share.alias("share"),
        (share < limit).alias("below"),
    )


def pattern_failures(df: DataFrame, feature: str, pattern: str) -> Column:
    """True where a value does not match, from its start, a pattern that may differ from row to row.

    ``#col#`` stands for the row's value of ``col``, and ``#col[i:j]#`` for its
    characters i to j, counted from 0, j included. Inserted text is literal: its
    special characters are escaped one by one, so it may stand anywhere in the
    pattern. Unknown columns and nulls insert nothing. The value is trimmed, text
    may follow the match, and null values are not checked.
    """
    parts: list[Column] = []
    done = 0
    for m in re.finditer(r"#([^#\[]*)(?:\[(\d+):(\d+)\])?#", pattern):
        parts.append(F.lit(pattern[done : m.start()]))
        column, first, last = m.groups()
        if column in df.columns:
            inserted = F.coalesce(F.col(f"`{column}`").cast("string"), F.lit(""))
            if first is not None:
                inserted = F.substring(inserted, int(first) + 1, max(0, int(last) - int(first) + 1))
            parts.append(F.regexp_replace(inserted, r"([\\^$.|?*+(){}\[\]&~#-])", r"\\$1"))
        done = m.end()
    regex = F.concat(F.lit("^(?:"), *parts, F.lit(pattern[done:]), F.lit(")"))
    return ~F.regexp_like(F.btrim(F.col(feature).cast("string"), F.lit(" \t\n\r\v\f")), regex)


def patterns(df: DataFrame, rules: list[Rule], period: str) -> DataFrame:
    """Per period and pattern rule, the number of rows that break it and their distinct values."""
    rs = [r for r in rules if r.check == "pattern" and r.feature in df.columns]
    if not rs:
        return df.sparkSession.createDataFrame([], f"rule_id bigint, {period} date, failures bigint, failing_values array<string>")
    aggs, structs = [], []
    for r in rs:
        failed = F.when(r.applies() & pattern_failures(df, r.feature, r.threshold), F.col(r.feature).cast("string"))
        aggs += [F.count(failed).alias(f"n{r.rule_id}"), F.array_sort(F.collect_set(failed)).alias(f"v{r.rule_id}")]
        structs.append(
            F.struct(
                F.lit(r.rule_id).cast("long").alias("rule_id"),
                F.col(f"n{r.rule_id}").alias("failures"),
                F.col(f"v{r.rule_id}").alias("failing_values"),
            )
        )
    return _explode_rows(df.groupBy(period).agg(*aggs), [period], structs).select("rule_id", period, "failures", "failing_values")


def infer_contract(df: DataFrame, max_domain: int = 20, presence_margin: float = 0.2) -> DataFrame:
    """Starting contract for a table: type, presence, domain, min and max rules per column.

    One aggregate gathers counts, minima and approximate distinct counts of
    every column; exact value sets are then collected only for the columns
    whose approximate count is small, so no large set is ever built.
    """
    spark = df.sparkSession
    cols = df.columns
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        v = value(df, c)
        aggs.append(F.count(v).alias(f"n{i}"))
        aggs.append(F.approx_count_distinct(v, 0.01).alias(f"a{i}"))
        if _numeric(df, c):
            aggs.append(F.min(v).cast("double").alias(f"m{i}"))
    stats = df.agg(*aggs).first()
    small = [i for i, c in enumerate(cols) if stats[f"a{i}"] < 2 * max_domain + 10]
    sets = {}
    if small:
        srow = df.agg(*[F.array_sort(F.collect_set(value(df, cols[i]).cast("string"))).alias(f"s{i}") for i in small]).first()
        sets = {i: srow[f"s{i}"] for i in small}
    rows = []
    total = stats["_rows"]
    for i, c in enumerate(cols):
        dt = df.schema[c].dataType
        kind = "int" if isinstance(dt, INTEGER_TYPES) else "float" if isinstance(dt, FLOAT_TYPES) else "str"
        rows.append((c, "type", kind))
        nonnull = stats[f"n{i}"]
        if total > 0:
            p = nonnull / total
            if nonnull == total:
                rows.append((c, "presence", "1"))
            elif p > presence_margin:
                rows.append((c, "presence", _fmt(round(p - presence_margin, 4))))
        if i in sets and len(sets[i]) < max_domain:
            rows.append((c, "domain", ",".join(sets[i])))
        if _numeric(df, c) and nonnull > 0 and stats[f"m{i}"] is not None and stats[f"m{i}"] >= 0:
            rows.append((c, "min", "0"))
        if _numeric(df, c) and "percentage" in c:
            rows.append((c, "max", "100"))
    return spark.createDataFrame(rows, "column_name string, constraint string, value string")


def _fmt(x: float) -> str:
    text = f"{x:.4f}".rstrip("0")
    return text + "0" if text.endswith(".") else text


__all__ = [
    "KPI_COLUMNS",
    "Rule",
    "column_types",
    "distinctness",
    "domains",
    "extreme_outliers",
    "infer_contract",
    "join_coverage",
    "load_rules",
    "new_columns",
    "pattern_failures",
    "patterns",
    "presence",
    "ranges",
    "share_drift",
    "size_drift",
    "top_value",
    "turnover",
    "value_shares",
    "with_period_facts",
]


def broken_rules(df: DataFrame, rules: list[Rule]) -> Column:
    """Ids of the rules that a row breaks, ascending: those of its checks that judge rows one by one.

    These are domain, range and pattern rules, and presence rules that ask for every
    row. A rule on a slice sees only the rows of its slice. A feature that the table
    lacks is absent in every row; other checks of it are left out.
    """
    broken = []
    for r in sorted(rules, key=lambda r: r.rule_id):
        known = r.feature in df.columns
        if r.slice_column and r.scope == "slice" and r.slice_column not in df.columns:
            continue
        if r.check == "presence" and float(r.threshold) == 1:
            fails = value(df, r.feature).isNull() if known else F.lit(True)
        elif r.check == "domain" and known:
            fails = ~F.coalesce(value(df, r.feature).cast("string").isin(r.threshold.split(",")), F.lit(False))
        elif r.check == "range" and known and _numeric(df, r.feature):
            low, high = parse_bounds(r.threshold)
            v = value(df, r.feature).cast("double")
            fails = (F.lit(False) if low is None else v < low) | (F.lit(False) if high is None else v > high)
        elif r.check == "pattern" and known:
            fails = pattern_failures(df, r.feature, r.threshold)
        else:
            continue
        broken.append(F.when(r.applies() & fails, F.lit(r.rule_id).cast("long")))
    return F.array_compact(F.array(*broken)) if broken else F.array().cast("array<bigint>")
