"""Contract rules on slices of a table that lie inside other slices.

A tree of slices is flattened into one row predicate per rule. Every row then
adds one entry to each rule that sees it, and a single grouped aggregate over
(rule, period, value) holds all that the checks need, however deep the slices
nest. The rest is arithmetic on that small table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.operators import quality as dq
from towerlens.sources.sinks import cut_lineage

@dataclass(frozen=True)
class Slice:
    """Rows whose ``column`` is in ``take`` (if given) and not in ``drop``; nulls are in neither.

    ``rules`` are triples of check, feature and threshold. Inner slices see only these rows.
    """

    name: str
    column: str
    take: tuple[str, ...] | None = None
    drop: tuple[str, ...] = ()
    rules: tuple[tuple[str, str, str], ...] = ()
    inner: tuple[Slice, ...] = field(default=())

    def keeps(self) -> Column:
        value = F.col(self.column).cast("string")
        kept = F.lit(True) if self.take is None else F.coalesce(value.isin(*self.take), F.lit(False))
        return kept & ~F.coalesce(value.isin(*self.drop), F.lit(False))


@dataclass(frozen=True)
class SlicedRule:
    slice: str
    rows: Column
    check: str
    feature: str
    threshold: str


def flatten(slices: tuple[Slice, ...], columns: list[str], outer: Column | None = None, path: str = "") -> Iterator[SlicedRule]:
    """Every rule of the tree with the rows that it sees; slices by a column that the table lacks are left out."""
    for part in slices:
        if part.column not in columns:
            continue
        rows = part.keeps() if outer is None else outer & part.keeps()
        name = f"{path}/{part.name}" if path else part.name
        for check, feature, threshold in part.rules:
            yield SlicedRule(name, rows, check, feature, threshold)
        yield from flatten(part.inner, columns, rows, name)


# Checks that group the rows by a value of the feature.
BY_VALUE = "drift", "top_share", "distinctness", "group_size", "entity_turnover", "mapping"

# What a row adds to a rule: the value it is grouped by, whether it counts, a number and a second value to compare.
_ENTRY = "struct<rule:int,value:string,hit:boolean,amount:double,other:string>"


def _entry(df: DataFrame, number: int, rule: SlicedRule) -> Column:
    names = [name.strip() for name in rule.feature.split(",")]
    parts = {"value": F.lit(None), "hit": F.lit(False), "amount": F.lit(None), "other": F.lit(None)}
    feature = F.lit(None) if rule.feature == "*" else dq.value(df, names[0])
    if rule.check == "presence":
        parts["hit"] = feature.isNotNull()
    elif rule.check == "range":
        low, high = dq.parse_bounds(rule.threshold)
        amount = feature.cast("double")
        parts["hit"] = (F.lit(False) if low is None else amount < low) | (F.lit(False) if high is None else amount > high)
    elif rule.check == "domain":
        parts["hit"] = ~F.coalesce(feature.cast("string").isin(*rule.threshold.split(",")), F.lit(False))
    elif rule.check == "pattern":
        parts["hit"] = dq.pattern_failures(df, names[0], rule.threshold)
    elif rule.check == "outliers":
        parts["amount"] = feature
    elif rule.check == "unique":
        parts["value"] = F.to_json(F.struct(*names), {"ignoreNullFields": "false"})
    elif rule.check in BY_VALUE:
        parts["value"] = feature
        if rule.check == "mapping":
            parts["other"] = F.col(rule.threshold)
    elif rule.check != "size_ratio":
        raise ValueError(f"no check named {rule.check} works on slices")
    parts["hit"] = F.coalesce(parts["hit"], F.lit(False))
    entry = F.struct(F.lit(number).alias("rule"), *[part.alias(name) for name, part in parts.items()])
    return F.when(rule.rows, entry.cast(_ENTRY))


def _verdict(rule: SlicedRule) -> tuple[Column, Column]:
    """What the rule observes in its row of :func:`_per_period`, and whether that fails it."""
    n, limit = F.col("n"), rule.threshold
    if rule.check == "presence":
        share = F.col("hits") / n
        return share, (share if float(limit) <= 1 else F.col("hits")) < float(limit)
    if rule.check in ("range", "domain", "pattern"):
        return F.col("hits"), F.col("hits") > 0
    if rule.check == "size_ratio":
        low, high = dq.parse_bounds(limit)
        ratio = n / F.col("previous_n")
        return ratio, (F.lit(False) if low is None else ratio < low) | (F.lit(False) if high is None else ratio > high)
    if rule.check == "drift":
        return F.col("moved"), F.col("moved") > float(limit)
    if rule.check == "top_share":
        share = F.col("top") / F.col("filled")
        return share, (share if float(limit) < 1 else F.col("top")) > float(limit)
    if rule.check == "distinctness":
        operation, bound = limit.split(":", 1)
        # A constant column isn't distinct at all.
        ratio = F.when(F.col("values") == 1, 0.0).otherwise(F.col("values") / n)
        return ratio, ~dq.COMPARISONS[operation.strip()](ratio, F.lit(float(bound)))
    if rule.check == "group_size":
        return F.col("top"), F.col("top") > float(limit)
    if rule.check == "unique":
        return F.col("repeated"), F.col("repeated") > 0
    if rule.check == "mapping":
        return F.col("ambiguous"), F.col("ambiguous") > 0
    if rule.check == "entity_turnover":
        new, lost = (float("inf") if bound is None else bound for bound in dq.parse_bounds(limit))
        return F.col("appeared") + F.col("lost"), (F.col("appeared") > new) | (F.col("lost") > lost)
    width = float(limit) * F.col("deviation")
    far = F.greatest(F.col("mean") - F.col("low"), F.col("high") - F.col("mean"))
    return far, F.coalesce(far > width, F.lit(False))


def _per_period(counted: DataFrame, periods: DataFrame) -> DataFrame:
    """One row per rule and period, with what the rule's values were in the period before.

    ``counted`` has one row per rule, period and value; ``periods`` gives each period's neighbours.
    """
    known = F.col("value").isNotNull()
    sums = counted.groupBy("rule", "period").agg(
        F.sum("n").alias("n"),
        F.sum("hits").alias("hits"),
        F.sum(F.when(known, F.col("n"))).alias("filled"),
        F.max(F.when(known, F.col("n"))).alias("top"),
        F.count("*").alias("values"),
        F.count_if(F.col("n") > 1).alias("repeated"),
        F.count_if(known & (F.col("least") < F.col("most"))).alias("ambiguous"),
        *[F.any_value(c).alias(c) for c in ("mean", "deviation", "low", "high")],
    )
    before = sums.select("rule", F.col("period").alias("previous"), F.col("n").alias("previous_n"), F.col("filled").alias("previous_filled"))
    sums = sums.join(F.broadcast(periods), "period").join(before, ["rule", "previous"], "left")

    # A value's share now less its share before; the latter is counted under the period that follows.
    shares = counted.where(known).join(sums.select("rule", "period", "next", "filled"), ["rule", "period"])
    share = F.col("n") / F.col("filled")
    now = shares.select("rule", "period", "value", share.alias("change"), F.lit(1).alias("here"))
    then = shares.where("next IS NOT NULL").select("rule", F.col("next").alias("period"), "value", (-share).alias("change"), F.lit(-1).alias("here"))
    moves = now.union(then).groupBy("rule", "period", "value").agg(F.sum("change").alias("change"), F.sum("here").alias("here"))
    moves = moves.groupBy("rule", "period").agg(
        F.max(F.abs("change")).alias("moved"), F.count_if(F.col("here") > 0).alias("appeared"), F.count_if(F.col("here") < 0).alias("lost")
    )
    # Nothing has moved where one of the two periods has no values.
    both = F.col("filled").isNotNull() & F.col("previous_filled").isNotNull()
    return sums.join(moves, ["rule", "period"], "left").withColumns({c: F.when(both, F.col(c)) for c in ("moved", "appeared", "lost")})


def check_slices(df: DataFrame, slices: tuple[Slice, ...], period: str) -> DataFrame:
    """``slice, check_name, feature, <period>, observed, failed`` for every rule and period with rows in its slice.

    ``observed`` is, by check: the share of filled rows (presence), the number of rows
    at fault (range, domain, pattern), rows over the rows before (size_ratio), the
    largest change of a value's share (drift), the share of the commonest value
    (top_share), distinct values per row (distinctness), the largest group (group_size),
    repeated keys (unique), values with several partners (mapping), entities that came
    or went (entity_turnover), and the largest distance from the mean (outliers).

    Periods are compared with the latest earlier one of the whole table; where the
    slice had no rows or no values then, there is nothing to compare and no row.
    """
    rules = list(flatten(slices, df.columns))
    kind = df.schema[period].dataType.simpleString()
    if not rules:
        schema = f"slice string, check_name string, feature string, {period} {kind}, observed double, failed boolean"
        return df.sparkSession.createDataFrame([], schema)
    # The first entry stands for the row itself: it gives the periods of the whole table.
    row = F.struct(F.lit(-1), *[F.lit(None)] * 4).cast(_ENTRY)
    entries = F.array_compact(F.array(row, *[_entry(df, i, rule) for i, rule in enumerate(rules)]))
    counted = (
        df.where(F.col(period).isNotNull())
        .select(F.col(period).alias("period"), F.explode(entries).alias("e"))
        .groupBy("period", "e.rule", "e.value")
        .agg(
            F.count("*").alias("n"),
            F.count_if("e.hit").alias("hits"),
            F.avg("e.amount").alias("mean"),
            F.stddev_samp("e.amount").alias("deviation"),
            F.min("e.amount").alias("low"),
            F.max("e.amount").alias("high"),
            F.min("e.other").alias("least"),
            F.max("e.other").alias("most"),
        )
    )
    counted = cut_lineage(counted)
    order = Window.orderBy("period")
    periods = counted.where("rule = -1").select("period", F.lag("period").over(order).alias("previous"), F.lead("period").over(order).alias("next"))
    found = _per_period(counted.where("rule >= 0"), periods)
    results = []
    for i, rule in enumerate(rules):
        observed, failed = _verdict(rule)
        names = [F.lit(text).alias(name) for name, text in (("slice", rule.slice), ("check_name", rule.check), ("feature", rule.feature))]
        results.append(F.when(F.col("rule") == i, F.struct(*names, observed.cast("double").alias("observed"), failed.alias("failed"))))
    found = found.select("period", F.coalesce(*results).alias("r")).where("r.observed IS NOT NULL")
    return found.select("r.slice", "r.check_name", "r.feature", F.col("period").alias(period), "r.observed", "r.failed")
