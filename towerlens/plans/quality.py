"""Data-quality jobs over the weekly counter panel and its contract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.operators import quality as dq
from towerlens.operators.slices import Slice, check_slices
from towerlens.sources import tables as tb

WEEK = "week_date"


def _rules(spark: SparkSession, data_dir: str) -> list[dq.Rule]:
    return dq.load_rules(tb.read(spark, data_dir, "quality_rules"))


def check_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each column's declared contract type with its stored type and count non-conforming values."""
    return dq.column_types(tb.weekly(spark, data_dir), _rules(spark, data_dir))


def check_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, values of a categorical column outside the contract's allowed list."""
    return dq.domains(tb.weekly(spark, data_dir), _rules(spark, data_dir), WEEK)


def check_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, values that break a pattern rule of the contract; patterns may name other columns of the row."""
    return dq.patterns(tb.weekly(spark, data_dir), _rules(spark, data_dir), WEEK)


# 4G cells, of these the ones on paired bands, and of these the ones on L1800.
CELL_SLICES = (
    Slice(
        "4g",
        "cell_tech",
        take=("4G",),
        rules=(("presence", tb.DATA, "0.95"),),
        inner=(
            Slice(
                "fdd",
                "cell_band",
                drop=("T2300",),
                rules=(("drift", "cell_band", "0.1"), ("size_ratio", "*", "0.9:1.2")),
                inner=(Slice("1800", "cell_band", take=("L1800",), rules=(("range", tb.PRB, "0:100"),)),),
            ),
        ),
    ),
)


def check_nested_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract rules on slices of the counters inside other slices, each week against the same slice before."""
    found = check_slices(tb.weekly(spark, data_dir), CELL_SLICES, WEEK)
    return found.select("slice", "check_name", WEEK, "observed", "failed")


def check_distinctness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the distinct-value ratio of a column against the contract's bound."""
    return dq.distinctness(tb.weekly(spark, data_dir), _rules(spark, data_dir), WEEK)


def check_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the counter table that the contract does not mention."""
    return dq.new_columns(tb.weekly(spark, data_dir), _rules(spark, data_dir))


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, KPI values outside the contract's inclusive bounds, with count and most extreme value."""
    return dq.ranges(tb.weekly(spark, data_dir), _rules(spark, data_dir), WEEK).select(
        "rule_id", "feature", WEEK, "bound", "violations", "extreme"
    )


def presence_by_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, non-null share of each feature named in presence rules, on all rows or on the rule's slice."""
    return dq.presence(tb.weekly(spark, data_dir), _rules(spark, data_dir), WEEK)


def column_extreme_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week and KPI column, whether the minimum or maximum lies beyond mean +/- 3 sample deviations."""
    return dq.extreme_outliers(tb.weekly(spark, data_dir), tb.KPI_COLUMNS, WEEK)


def dominant_band_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the commonest cell_band and whether its share of non-null rows exceeds 0.5."""
    return dq.top_value(tb.weekly(spark, data_dir), "cell_band", WEEK, 0.5)


def band_share_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Week-on-week L-infinity drift of the cell_band distribution, with the value that moved most."""
    return dq.share_drift(tb.weekly(spark, data_dir), "cell_band", WEEK, 0.1)


def batch_size_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each weekly batch over the previous batch, flagged outside 0.9 to 1.2."""
    return dq.size_drift(tb.weekly(spark, data_dir), WEEK, 0.9, 1.2)


def duplicate_counter_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys (cell_name, week_period) that occur in more than one row."""
    counts = tb.weekly(spark, data_dir).groupBy("cell_name", "week_period").agg(F.count(F.lit(1)).alias("copies"))
    return counts.filter(F.col("copies") > 1)


def cell_site_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that map to more than one site, breaking the cell-to-site dependency."""
    per = tb.weekly(spark, data_dir).groupBy("cell_name").agg(
        F.count_distinct("site_id").alias("site_count"), F.array_sort(F.collect_set("site_id")).alias("site_ids")
    )
    return per.filter(F.col("site_count") > 1)


def inventory_join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per week, the share of distinct counter cells known to the cell inventory; flagged below 0.99."""
    return dq.join_coverage(
        tb.weekly(spark, data_dir), "cell_name", tb.site_cells(spark, data_dir), "cell_name", WEEK, 0.99
    )


def cell_turnover_check(spark: SparkSession, data_dir: str, max_new: int = 300, max_lost: int = 200) -> DataFrame:
    """Cells that appeared or disappeared since the previous weekly batch, flagged above the limits."""
    t = dq.turnover(tb.weekly(spark, data_dir), "cell_name", WEEK).filter(F.col("_idx") > 1)
    return t.select(
        WEEK,
        F.col("appeared").alias("new_cells"),
        F.col("disappeared").alias("lost_cells"),
        ((F.col("appeared") > max_new) | (F.col("disappeared") > max_lost)).alias("flagged"),
    )


def oversized_site_groups(spark: SparkSession, data_dir: str, limit: int = 24) -> DataFrame:
    """Sites with more than ``limit`` counter rows in one week."""
    w = tb.weekly(spark, data_dir).filter(F.col("site_id").isNotNull())
    counts = w.groupBy(WEEK, "site_id").agg(F.count(F.lit(1)).alias("rows"))
    return counts.filter(F.col("rows") > limit)


def infer_counter_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """A starting data contract for the counter table: one row per column and inferred constraint."""
    return dq.infer_contract(tb.weekly(spark, data_dir))


DUPLICATE_COUNTER_KEYS_SQL = """
SELECT cell_name, week_period, count(*) AS copies FROM weekly_counters GROUP BY ALL HAVING count(*) > 1
"""

BATCH_SIZE_DRIFT_SQL = """
WITH c AS (SELECT week_date, count(*) AS rows FROM weekly_counters GROUP BY week_date),
l AS (SELECT week_date, rows, lag(rows) OVER (ORDER BY week_date) AS previous_rows FROM c)
SELECT week_date, rows, previous_rows, rows / previous_rows AS ratio,
       rows / previous_rows < 0.9 OR rows / previous_rows > 1.2 AS drifted
FROM l WHERE previous_rows IS NOT NULL
"""

OVERSIZED_SITE_GROUPS_SQL = """
SELECT week_date, site_id, count(*) AS rows FROM weekly_counters WHERE site_id IS NOT NULL
GROUP BY ALL HAVING count(*) > 24
"""

CELL_SITE_MAPPING_CONFLICTS_SQL = """
SELECT cell_name, count(DISTINCT site_id) AS site_count, list_sort(list_distinct(list(site_id))) AS site_ids
FROM weekly_counters GROUP BY cell_name HAVING count(DISTINCT site_id) > 1
"""

INVENTORY_JOIN_COVERAGE_SQL = """
WITH k AS (SELECT DISTINCT week_date, cell_name FROM weekly_counters WHERE cell_name IS NOT NULL),
m AS (
  SELECT k.week_date, count(*) AS cells,
         count(*) FILTER (WHERE k.cell_name IN (SELECT cell_name FROM site_cells)) AS matched
  FROM k GROUP BY k.week_date)
SELECT week_date, cells, matched, matched / cells AS share, matched / cells < 0.99 AS below FROM m
"""

COLUMN_EXTREME_OUTLIERS_SQL = """
WITH l AS (
  SELECT week_date, column_name, v FROM (SELECT * FROM weekly_counters)
  UNPIVOT (v FOR column_name IN (total_voice_traffic_kerlangs, total_data_traffic_dl_gb, total_data_traffic_ul_gb,
    average_throughput_dl_kbps, average_number_of_users_in_queue, average_prb_load_dl, average_active_users))
  WHERE NOT isnan(v)),
s AS (SELECT week_date, column_name, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min_value, max(v) AS max_value
      FROM l GROUP BY ALL)
SELECT *, coalesce(min_value < mean - 3 * stddev, false) AS low_outlier, coalesce(max_value > mean + 3 * stddev, false) AS high_outlier
FROM s
"""

DOMINANT_BAND_CHECK_SQL = """
WITH c AS (SELECT week_date, cell_band AS value, count(*) AS n FROM weekly_counters WHERE cell_band IS NOT NULL GROUP BY ALL),
t AS (SELECT week_date, sum(n) AS nonnull_rows FROM c GROUP BY week_date),
m AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_date ORDER BY n DESC, value) AS rn FROM c) WHERE rn = 1)
SELECT m.week_date, m.value AS top_value, m.n AS top_rows, t.nonnull_rows, m.n / t.nonnull_rows AS share,
       m.n / t.nonnull_rows > 0.5 AS flagged
FROM m JOIN t USING (week_date)
"""

BAND_SHARE_DRIFT_SQL = """
WITH c AS (SELECT week_date, cell_band AS value, count(*) AS n FROM weekly_counters WHERE cell_band IS NOT NULL GROUP BY ALL),
s AS (SELECT week_date, value, n / sum(n) OVER (PARTITION BY week_date) AS share FROM c),
wk AS (SELECT DISTINCT week_date FROM weekly_counters),
p AS (SELECT week_date, lag(week_date) OVER (ORDER BY week_date) AS prev FROM wk),
u AS (
  SELECT p.week_date, x.value,
    coalesce((SELECT share FROM s WHERE s.week_date = p.week_date AND s.value = x.value), 0) AS cur,
    coalesce((SELECT share FROM s WHERE s.week_date = p.prev AND s.value = x.value), 0) AS old
  FROM p JOIN (SELECT week_date, value FROM s) x ON x.week_date IN (p.week_date, p.prev)
  WHERE p.prev IS NOT NULL),
d AS (SELECT DISTINCT week_date, value, cur - old AS chg, abs(cur - old) AS dist FROM u),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY week_date ORDER BY dist DESC, value) AS rn FROM d) WHERE rn = 1)
SELECT week_date, dist AS distance, value AS top_value, chg AS top_change, dist > 0.1 AS drifted FROM b
"""

CELL_TURNOVER_CHECK_SQL = """
WITH k AS (SELECT DISTINCT week_date, cell_name FROM weekly_counters WHERE cell_name IS NOT NULL),
wk AS (SELECT DISTINCT week_date FROM weekly_counters),
p AS (SELECT week_date, lag(week_date) OVER (ORDER BY week_date) AS prev FROM wk),
c AS (
  SELECT p.week_date,
    (SELECT count(*) FROM k a WHERE a.week_date = p.week_date
       AND NOT EXISTS (SELECT 1 FROM k b WHERE b.week_date = p.prev AND b.cell_name = a.cell_name)) AS new_cells,
    (SELECT count(*) FROM k a WHERE a.week_date = p.prev
       AND NOT EXISTS (SELECT 1 FROM k b WHERE b.week_date = p.week_date AND b.cell_name = a.cell_name)) AS lost_cells
  FROM p WHERE p.prev IS NOT NULL)
SELECT week_date, new_cells, lost_cells, new_cells > 300 OR lost_cells > 200 AS flagged FROM c
"""

_KPI_LIST = (
    "total_voice_traffic_kerlangs, total_data_traffic_dl_gb, total_data_traffic_ul_gb, average_throughput_dl_kbps, "
    "average_number_of_users_in_queue, average_prb_load_dl, average_active_users"
)

RANGE_VIOLATIONS_SQL = f"""
WITH rules AS (
  SELECT rule_id, feature, TRY_CAST(nullif(split_part(threshold, ':', 1), '') AS DOUBLE) AS lo,
         TRY_CAST(nullif(split_part(threshold, ':', 2), '') AS DOUBLE) AS hi
  FROM quality_rules WHERE "check" = 'range'),
v AS (SELECT week_date, feature, x FROM weekly_counters UNPIVOT (x FOR feature IN ({_KPI_LIST})) WHERE NOT isnan(x)),
j AS (SELECT r.rule_id, r.feature, v.week_date, v.x, r.lo, r.hi FROM v JOIN rules r USING (feature)),
s AS (
  SELECT rule_id, feature, week_date, 'min' AS bound, count(*) FILTER (WHERE x < lo) AS violations, min(x) FILTER (WHERE x < lo) AS extreme
  FROM j WHERE lo IS NOT NULL GROUP BY ALL
  UNION ALL
  SELECT rule_id, feature, week_date, 'max', count(*) FILTER (WHERE x > hi), max(x) FILTER (WHERE x > hi)
  FROM j WHERE hi IS NOT NULL GROUP BY ALL)
SELECT rule_id, feature, week_date, bound, violations, extreme FROM s WHERE violations > 0
"""

PRESENCE_BY_SLICE_SQL = """
WITH rules AS (SELECT rule_id, feature, CAST(threshold AS DOUBLE) AS thr, scope, slice_column, slice_values
               FROM quality_rules WHERE "check" = 'presence'),
w AS (SELECT *, row_number() OVER () AS rid FROM weekly_counters),
j AS (
  SELECT r.rule_id, r.thr, w.week_date,
    CASE r.feature
      WHEN 'cell_name' THEN w.cell_name IS NOT NULL WHEN 'cell_tech' THEN w.cell_tech IS NOT NULL
      WHEN 'cell_band' THEN w.cell_band IS NOT NULL WHEN 'site_id' THEN w.site_id IS NOT NULL
      WHEN 'total_voice_traffic_kerlangs' THEN coalesce(NOT isnan(w.total_voice_traffic_kerlangs), false)
      WHEN 'total_data_traffic_dl_gb' THEN coalesce(NOT isnan(w.total_data_traffic_dl_gb), false)
      WHEN 'total_data_traffic_ul_gb' THEN coalesce(NOT isnan(w.total_data_traffic_ul_gb), false)
      WHEN 'average_throughput_dl_kbps' THEN coalesce(NOT isnan(w.average_throughput_dl_kbps), false)
      WHEN 'average_number_of_users_in_queue' THEN coalesce(NOT isnan(w.average_number_of_users_in_queue), false)
      WHEN 'average_prb_load_dl' THEN coalesce(NOT isnan(w.average_prb_load_dl), false)
      WHEN 'average_active_users' THEN coalesce(NOT isnan(w.average_active_users), false)
      ELSE false END AS present
  FROM rules r, w
  WHERE r.scope <> 'slice' OR list_contains(string_split(r.slice_values,
      ','), CASE r.slice_column WHEN 'cell_tech' THEN w.cell_tech WHEN 'cell_band' THEN w.cell_band
                                WHEN 'site_id' THEN w.site_id WHEN 'cell_name' THEN w.cell_name END))
SELECT rule_id, week_date, count(*) AS rows, count(*) FILTER (WHERE present) AS present,
  count(*) FILTER (WHERE present) / count(*) AS share, thr AS threshold,
  CASE WHEN thr <= 1 THEN count(*) FILTER (WHERE present) / count(*) < thr ELSE count(*) FILTER (WHERE present) < thr END AS failed
FROM j GROUP BY rule_id, week_date, thr
"""

CHECK_DOMAINS_SQL = """
WITH rules AS (SELECT rule_id, feature, string_split(threshold, ',') AS allowed FROM quality_rules WHERE "check" = 'domain'),
v AS (SELECT week_date, feature, x FROM weekly_counters UNPIVOT INCLUDE NULLS (x FOR feature IN (cell_name, cell_tech, cell_band, site_id))),
j AS (SELECT r.rule_id, v.week_date, v.x, r.allowed FROM v JOIN rules r USING (feature)),
g AS (
  SELECT rule_id, week_date,
    coalesce(list_sort(list_distinct(list(x) FILTER (WHERE x IS NOT NULL AND NOT list_contains(allowed, x)))), []) AS outside,
    count(*) FILTER (WHERE x IS NULL) AS null_rows
  FROM j GROUP BY rule_id, week_date)
SELECT rule_id, week_date, outside, null_rows FROM g WHERE len(outside) > 0 OR null_rows > 0
"""

CHECK_DISTINCTNESS_SQL = """
WITH rules AS (SELECT rule_id, feature, split_part(threshold, ':', 1) AS op, CAST(split_part(threshold, ':', 2) AS DOUBLE) AS b
               FROM quality_rules WHERE "check" = 'distinctness'),
v AS (SELECT week_date, feature, x FROM weekly_counters UNPIVOT INCLUDE NULLS (x FOR feature IN (cell_name, cell_tech, cell_band, site_id))),
j AS (SELECT r.rule_id, r.op, r.b, v.week_date, v.x FROM v JOIN rules r USING (feature)),
g AS (
  SELECT rule_id, op, b, week_date, count(DISTINCT x) + max(CASE WHEN x IS NULL THEN 1 ELSE 0 END) AS distinct_values,
         count(*) AS rows
  FROM j GROUP BY ALL),
d AS (SELECT *, CASE WHEN distinct_values = 1 THEN 0.0 ELSE distinct_values / rows END AS distinctness FROM g)
SELECT rule_id, week_date, distinct_values, rows, distinctness,
  CASE op WHEN 'lt' THEN distinctness < b WHEN 'eq' THEN distinctness = b WHEN 'gt' THEN distinctness > b END AS passed
FROM d
"""

CHECK_NEW_COLUMNS_SQL = """
WITH named AS (
  SELECT DISTINCT trim(f) AS c FROM quality_rules, unnest(string_split(feature, ',')) AS t(f)
  UNION SELECT slice_column FROM quality_rules WHERE slice_column IS NOT NULL)
SELECT column_name FROM (DESCRIBE weekly_counters)
WHERE column_name NOT IN (SELECT c FROM named WHERE c IS NOT NULL AND c <> '*')
"""

CHECK_COLUMN_TYPES_SQL = f"""
WITH r AS (SELECT rule_id, feature, threshold AS declared FROM quality_rules WHERE "check" = 'type'),
d AS (
  SELECT column_name,
    CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint' WHEN 'SMALLINT' THEN 'smallint'
      WHEN 'DOUBLE' THEN 'double' WHEN 'FLOAT' THEN 'float' WHEN 'VARCHAR' THEN 'string' WHEN 'DATE' THEN 'date'
      WHEN 'TIMESTAMP WITH TIME ZONE' THEN 'timestamp' WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS stored
  FROM (DESCRIBE weekly_counters)),
v AS (SELECT feature, x FROM weekly_counters UNPIVOT (x FOR feature IN ({_KPI_LIST})) WHERE NOT isnan(x)),
o AS (SELECT feature, count(DISTINCT x) FILTER (WHERE x <> floor(x)) AS n FROM v GROUP BY feature),
j AS (
  SELECT r.rule_id, r.feature, r.declared, coalesce(d.stored, 'missing') AS stored_type,
    CASE WHEN trim(r.declared) = 'int' AND d.stored IN ('double', 'float') THEN coalesce(o.n, 0) ELSE 0 END AS offenders,
    CASE WHEN d.stored IS NULL THEN false
         WHEN trim(r.declared) = 'int' THEN d.stored IN ('int', 'bigint', 'smallint', 'tinyint', 'double', 'float')
         WHEN trim(r.declared) = 'float' THEN d.stored IN ('int', 'bigint', 'smallint', 'tinyint', 'double', 'float')
         WHEN trim(r.declared) = 'str' THEN d.stored = 'string' ELSE false END AS ok
  FROM r LEFT JOIN d ON d.column_name = r.feature LEFT JOIN o ON o.feature = r.feature)
SELECT rule_id, feature, declared, stored_type, offenders, ok AND offenders = 0 AS conforms FROM j
"""


CHECK_NESTED_SLICES_SQL = """
WITH weeks AS (SELECT week_date, lag(week_date) OVER (ORDER BY week_date) AS previous FROM (SELECT DISTINCT week_date FROM weekly_counters)),
lte AS (SELECT * FROM weekly_counters WHERE cell_tech = '4G'),
fdd AS (SELECT * FROM lte WHERE coalesce(cell_band <> 'T2300', true)),
sizes AS (SELECT week_date, count(*) AS n, count(cell_band) AS filled FROM fdd GROUP BY 1),
pairs AS (
  SELECT w.week_date, w.previous, c.n, c.filled, p.n AS previous_n, p.filled AS previous_filled
  FROM weeks w JOIN sizes c ON c.week_date = w.week_date JOIN sizes p ON p.week_date = w.previous),
bands AS (SELECT week_date, cell_band, count(*) AS n FROM fdd WHERE cell_band IS NOT NULL GROUP BY 1, 2),
moves AS (
  SELECT q.week_date, b.cell_band, b.n / q.filled AS change FROM pairs q JOIN bands b ON b.week_date = q.week_date
  UNION ALL SELECT q.week_date, b.cell_band, -b.n / q.previous_filled FROM pairs q JOIN bands b ON b.week_date = q.previous),
drift AS (
  SELECT week_date, max(abs(change)) AS observed
  FROM (SELECT week_date, cell_band, sum(change) AS change FROM moves GROUP BY 1, 2)
  WHERE week_date IN (SELECT week_date FROM pairs WHERE filled > 0 AND previous_filled > 0) GROUP BY 1)
SELECT '4g' AS slice, 'presence' AS check_name, week_date, avg(CAST(ok AS INT)) AS observed, avg(CAST(ok AS INT)) < 0.95 AS failed
FROM (SELECT week_date, total_data_traffic_dl_gb IS NOT NULL AND NOT isnan(total_data_traffic_dl_gb) AS ok FROM lte) GROUP BY week_date
UNION ALL SELECT '4g/fdd', 'drift', week_date, observed, observed > 0.1 FROM drift
UNION ALL SELECT '4g/fdd', 'size_ratio', week_date, n / previous_n, n / previous_n < 0.9 OR n / previous_n > 1.2 FROM pairs
UNION ALL SELECT '4g/fdd/1800', 'range', week_date, CAST(sum(bad) AS DOUBLE), sum(bad) > 0
FROM (SELECT week_date, CAST(coalesce(NOT isnan(average_prb_load_dl) AND (average_prb_load_dl < 0 OR average_prb_load_dl > 100), false) AS INT) AS bad
      FROM fdd WHERE cell_band = 'L1800') GROUP BY week_date
"""
