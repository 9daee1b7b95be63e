"""One anomaly report per weekly batch, built from the contract checks, plus example rows per anomaly.

Every check runs per period over the rows it is given, comparing each period
with the one before, so validating a batch means handing in the batch and its
baseline week. The checks' differing outputs are mapped onto one report
schema; anomalies are numbered ``check-batch-date-n`` and row-level anomalies
get up to ``n`` offending rows as JSON, picked in a fixed hashed order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.operators import quality as dq
from towerlens.streaming.running import running_outliers_batch

REPORT_SCHEMA = (
    "week_date date, check string, rule_id bigint, feature string, observed double, threshold string, description string"
)
EXAMPLES = 5

PERIOD = "week_date"


# Checks whose anomalies each name one entity of the data instead of the rule's feature.
ENTITY_CHECKS = ("group_size", "unique_key", "mapping")


def _of_rule(rules: list[dq.Rule], attribute: str) -> Column:
    """Attribute of the rule that a row's ``rule_id`` names."""
    if not rules:
        return F.lit(None).cast("string")
    pairs = [x for r in rules for x in (F.lit(r.rule_id).cast("long"), F.lit(getattr(r, attribute)))]
    return F.element_at(F.create_map(*pairs), F.col("rule_id"))


def _counted(count: str, text: str) -> Column:
    return F.concat(F.col(count).cast("string"), F.lit(text))


def _rule_anomalies(rows: DataFrame, rule: dq.Rule, inventory_cells: DataFrame | None) -> DataFrame | None:
    """``week_date, check, feature, observed, description`` for a rule that compares weeks, groups or tables."""
    if not set(rule.features) <= set(rows.columns):
        return None
    rows = rows.filter(rule.applies()) if rule.scope == "slice" else rows
    name, limit = (rule.features or ["*"])[0], rule.threshold
    feature = F.lit(rule.feature)
    if rule.check == "size_ratio":
        low, high = dq.parse_bounds(limit)
        found = dq.size_drift(rows, PERIOD, low or 0.0, float("inf") if high is None else high).filter("drifted")
        parts = "size_drift", feature, F.col("ratio"), F.concat(_counted("rows", " rows after "), F.col("previous_rows").cast("string"))
    elif rule.check == "entity_turnover":
        new, lost = (float("inf") if bound is None else bound for bound in dq.parse_bounds(limit))
        found = dq.turnover(rows, name, PERIOD).filter((F.col("appeared") > new) | (F.col("disappeared") > lost))
        text = F.concat(_counted("appeared", " new, "), _counted("disappeared", " lost"))
        parts = "entity_turnover", feature, F.col("appeared") + F.col("disappeared"), text
    elif rule.check == "group_size":
        found = rows.filter(F.col(name).isNotNull()).groupBy(PERIOD, name).agg(F.count("*").alias("n")).filter(F.col("n") > float(limit))
        parts = "group_size", F.col(name), F.col("n"), F.concat(F.lit(f"rows of {name} "), F.col(name).cast("string"))
    elif rule.check == "unique":
        found = rows.groupBy(PERIOD, *(c for c in rule.features if c != PERIOD)).agg(F.count("*").alias("n")).filter("n > 1")
        parts = "unique_key", F.col(name), F.col("n"), F.lit(f"{rule.feature} occurs more than once")
    elif rule.check == "mapping":
        found = rows.groupBy(PERIOD, name).agg(F.count_distinct(limit).alias("n")).filter("n > 1")
        parts = "mapping", F.col(name), F.col("n"), F.lit(f"{name} maps to several values of {limit}")
    elif rule.check == "join_share" and inventory_cells is not None:
        share, _, reference = limit.partition(":")
        known = reference.rpartition(".")[2] or name
        found = dq.join_coverage(rows, name, inventory_cells, known, PERIOD, float(share)).filter("below")
        parts = "join_quality", feature, F.col("share"), F.concat(_counted("matched", " of "), _counted("cells", " known"))
    elif rule.check == "drift":
        found = dq.share_drift(rows, name, PERIOD, float(limit)).filter("drifted")
        parts = "drift", feature, F.col("distance"), F.concat(F.lit("value that moved most: "), F.col("top_value"))
    elif rule.check == "top_share":
        found = dq.top_value(rows, name, PERIOD, float(limit)).filter("flagged")
        parts = "top_frequency", feature, F.col("share"), F.concat(F.lit("commonest value "), F.col("top_value"))
    elif rule.check == "outliers":
        found = dq.extreme_outliers(rows, [name], PERIOD, float(limit)).filter("low_outlier OR high_outlier")
        side = F.when(F.col("high_outlier"), "maximum above the band").otherwise("minimum below the band")
        parts = "outlier", feature, F.when(F.col("high_outlier"), F.col("max_value")).otherwise(F.col("min_value")), side
    elif rule.check == "pattern":
        failed = F.count(F.when(dq.pattern_failures(rows, name, limit), 1))
        found = rows.groupBy(PERIOD).agg(failed.alias("n")).filter("n > 0")
        parts = "pattern", feature, F.col("n"), _counted("n", " values do not match")
    else:
        return None
    return found.select(PERIOD, F.lit(rule.rule_id).cast("long").alias("rule_id"), *_named(*parts))


def _named(check: str, feature: Column, observed: Column, description: Column) -> list[Column]:
    return [
        F.lit(check).alias("check"),
        feature.cast("string").alias("feature"),
        observed.cast("double").alias("observed"),
        description.cast("string").alias("description"),
    ]


def anomaly_report(rows: DataFrame, rules: list[dq.Rule], inventory_cells: DataFrame | None = None) -> DataFrame:
    """All anomalies of every period in ``rows`` against the period before it, in one report.

    Every check runs because a rule asks for it, with that rule's threshold.
    ``running_outliers`` rules need the whole history: see :func:`running_report`.
    """
    feature = _of_rule(rules, "feature")
    types = dq.column_types(rows, rules, PERIOD).filter(~F.col("conforms"))
    domains = dq.domains(rows, rules, PERIOD)
    distinct = dq.distinctness(rows, rules, PERIOD).filter(~F.col("passed"))
    ranges = dq.ranges(rows, rules, PERIOD)
    presence = dq.presence(rows, rules, PERIOD).filter("failed")
    outside = F.concat(F.lit("values outside the domain: "), F.array_join("outside", ","), F.lit("; null rows: "), F.col("null_rows").cast("string"))
    found = [
        (types, "type", F.col("offenders"), F.concat(F.lit("stored as "), F.col("stored_type"))),
        (domains, "domain", F.size("outside") + F.col("null_rows"), outside),
        (distinct, "distinctness", F.col("distinctness"), F.concat(F.lit("distinct values: "), F.col("distinct_values").cast("string"))),
        (presence, "presence", F.col("share"), F.concat(_counted("present", " of "), _counted("rows", " rows filled"))),
    ]
    for side in ("min", "max"):
        text = _counted("violations", f" values beyond the {side} bound")
        found.append((ranges.filter(F.col("bound") == side), f"range_{side}", F.col("extreme"), text))
    parts = [df.select(PERIOD, "rule_id", *_named(check, feature, seen, text)) for df, check, seen, text in found]
    parts += [part for r in rules if (part := _rule_anomalies(rows, r, inventory_cells)) is not None]
    return _report(parts, rules)


def _report(parts: list[DataFrame], rules: list[dq.Rule]) -> DataFrame:
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    threshold = _of_rule(rules, "threshold").alias("threshold")
    return report.select(F.col(PERIOD).alias("week_date"), "check", "rule_id", "feature", "observed", threshold, "description")


def running_report(history: DataFrame, rules: list[dq.Rule]) -> DataFrame:
    """Anomalies of the ``running_outliers`` rules: per week, how many values lie far from their cell's earlier mean.

    ``history`` holds all weeks up to the ones of interest.
    """
    parts = [history.sparkSession.createDataFrame([], REPORT_SCHEMA).drop("threshold")]
    for r in rules:
        if r.check != "running_outliers" or r.feature not in history.columns:
            continue
        rows = history.filter(r.applies()).dropDuplicates()
        values = rows.select("cell_name", PERIOD, "extracted_at", dq.value(rows, r.feature).alias("value"))
        far = running_outliers_batch(values.filter("value IS NOT NULL AND value <> -1"), float(r.threshold))
        weeks = far.groupBy(PERIOD).agg(F.count("*").alias("n"))
        text = _counted("n", " values far from the mean of earlier weeks")
        parts.append(weeks.select(PERIOD, F.lit(r.rule_id).cast("long").alias("rule_id"), *_named("running_outlier", F.lit(r.feature), F.col("n"), text)))
    return _report(parts, rules)


def number_anomalies(report: DataFrame, batch_id: Column) -> DataFrame:
    """Add ``anomaly_id`` = check-batch-date-n, numbering anomalies of one check within a batch and date."""
    w = Window.partitionBy("batch_id", "week_date", "check").orderBy(
        F.col("rule_id").asc_nulls_first(), "feature", "description"
    )
    out = report.withColumn("batch_id", batch_id)
    n = F.row_number().over(w)
    return out.withColumn(
        "anomaly_id",
        F.concat_ws("-", F.col("check"), F.col("batch_id"), F.date_format("week_date", "yyyyMMdd"), n.cast("string")),
    )


def _violations(rows: DataFrame, rules: list[dq.Rule], inventory_cells: DataFrame | None) -> DataFrame:
    """Each row with the (check, rule_id, feature) keys of the row-level anomalies it takes part in."""
    keys: list[Column] = []

    def key(check: str, rule_id, feature, cond: Column) -> Column:
        return F.when(
            cond,
            F.struct(
                F.lit(check).alias("check"),
                F.lit(rule_id).cast("long").alias("rule_id"),
                (feature if isinstance(feature, Column) else F.lit(feature)).cast("string").alias("feature"),
            ),
        )

    out = rows
    for r in rules:
        if not r.features or not set(r.features) <= set(rows.columns):
            continue
        app = r.applies()
        if r.check in ("unique", "group_size"):
            # Copies of a key or the rows of a group, counted within the rule's slice.
            count = f"_n{r.rule_id}"
            window = Window.partitionBy(PERIOD, *(c for c in r.features if c != PERIOD))
            out = out.withColumn(count, F.count(F.when(app, 1)).over(window))
            entity = F.col(r.features[0])
            if r.check == "unique":
                keys.append(key("unique_key", r.rule_id, entity, app & (F.col(count) > 1)))
            else:
                keys.append(key("group_size", r.rule_id, entity, app & entity.isNotNull() & (F.col(count) > float(r.threshold))))
            continue
        if r.check == "join_share" and inventory_cells is not None:
            name, flag = r.features[0], f"_known{r.rule_id}"
            known = inventory_cells.select(F.col(r.threshold.rpartition(".")[2]).alias(name)).distinct()
            out = out.join(known.withColumn(flag, F.lit(True)), on=name, how="left")
            keys.append(key("join_quality", r.rule_id, name, app & F.col(flag).isNull()))
            continue
        v = dq.value(rows, r.features[0])
        if r.check == "domain":
            allowed = r.threshold.split(",")
            keys.append(key("domain", r.rule_id, r.feature, app & (v.isNull() | ~v.cast("string").isin(allowed))))
        elif r.check == "range" and dq._numeric(rows, r.feature):
            lo, hi = dq.parse_bounds(r.threshold)
            if lo is not None:
                keys.append(key("range_min", r.rule_id, r.feature, app & F.coalesce(v < lo, F.lit(False))))
            if hi is not None:
                keys.append(key("range_max", r.rule_id, r.feature, app & F.coalesce(v > hi, F.lit(False))))
        elif r.check == "presence":
            keys.append(key("presence", r.rule_id, r.feature, app & v.isNull()))
        elif r.check == "pattern":
            keys.append(key("pattern", r.rule_id, r.feature, app & dq.pattern_failures(rows, r.feature, r.threshold)))
    payload = F.to_json(F.struct(*[F.col(c) for c in rows.columns]), {"ignoreNullFields": "false"})
    return out.select(
        PERIOD, F.xxhash64(*[F.col(c) for c in rows.columns]).alias("_h"), payload.alias("row_json"),
        F.filter(F.array(*keys), lambda x: x.isNotNull()).alias("_keys"),
    ).select(PERIOD, "_h", "row_json", F.explode("_keys").alias("_k"))


def _join_key(check: Column, rule_id: Column, feature: Column) -> Column:
    """One exact key per anomaly: its check and rule, and the entity where the anomaly names one."""
    entity = F.when(check.isin(*ENTITY_CHECKS), F.coalesce(feature, F.lit(""))).otherwise("")
    return F.concat(check, F.lit("#"), rule_id.cast("string"), F.lit("@"), entity)


def anomaly_examples(
    rows: DataFrame, numbered: DataFrame, rules: list[dq.Rule], inventory_cells: DataFrame | None = None, n: int = EXAMPLES
) -> DataFrame:
    """Up to ``n`` offending rows per row-level anomaly as JSON, in a fixed hashed order."""
    viol = _violations(rows, rules, inventory_cells).select(
        PERIOD, "_h", "row_json", _join_key(F.col("_k.check"), F.col("_k.rule_id"), F.col("_k.feature")).alias("_jk")
    )
    anomalies = numbered.select("anomaly_id", PERIOD, _join_key(F.col("check"), F.col("rule_id"), F.col("feature")).alias("_jk"))
    joined = viol.join(anomalies, on=[PERIOD, "_jk"]).select("anomaly_id", "_h", "row_json")
    w = Window.partitionBy("anomaly_id").orderBy("_h", "row_json")
    return (
        joined.withColumn("example", F.row_number().over(w))
        .filter(F.col("example") <= n)
        .select("anomaly_id", F.col("example").cast("int"), "row_json")
    )
