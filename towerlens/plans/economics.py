"""Economic jobs: site revenue, priced traffic gains, cash flows, NPV, IRR, payback and ranking.

Money is one currency unit throughout. Unit prices are per MB of data and per
minute of voice, one row per year; traffic is in GB and kilo-erlangs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.operators import finance as fin
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage

COMMISSION = 0.11
MB_PER_GB = 1024.0
MINUTES_PER_KERLANG_WEEK = 60000.0
WEEKS_PER_YEAR = 52
WACC = 0.10
MARGIN_SHARE = 0.1
STAND_IN_ACTION = "Add 1800"
FIRST_PLAN_YEAR = 2022
PLAN_YEARS = 3

# Percentage charges on 4G data revenue that make up a site's monthly opex:
# advertising and promotion, CST, PSE, customer service, MSA, FGHMF, MF, business tax, CD.
MONTHLY_CHARGES_PCT = {
    "advertising": 1.7,
    "cst": 4.5,
    "pse": 0.0,
    "customer_service": 1.0,
    "msa": 15.13,
    "fghmf": 3.5,
    "mf": 1.4,
    "business_tax": 0.4,
    "cd": 6.0,
}


def _clean_traffic(counters: DataFrame, cols: list[str]) -> DataFrame:
    """Exact copies dropped; NaN, -1 and 9999 in the given columns as null."""
    out = counters.dropDuplicates()
    fixes = {}
    for c in cols:
        v = tb.null_nan(c)
        fixes[c] = F.when(v.isin(-1.0, 9999.0), None).otherwise(v)
    return out.withColumns(fixes)


def site_annual_revenue(spark: SparkSession, data_dir: str, commission: float = COMMISSION) -> DataFrame:
    """Yearly revenue per site from mean weekly data and voice traffic priced by year, net of commission."""
    counters = _clean_traffic(tb.weekly(spark, data_dir), [tb.DATA, tb.VOICE])
    weekly = counters.groupBy("site_id", "week_date").agg(F.sum(tb.DATA).alias("data"), F.sum(tb.VOICE).alias("voice"))
    yearly = weekly.groupBy("site_id", F.year("week_date").alias("year")).agg(
        F.avg("data").alias("data"), F.avg("voice").alias("voice")
    )
    # unit_prices holds one row per calendar year, so it is broadcast.
    prices = F.broadcast(tb.read(spark, data_dir, "unit_prices").select("year", "ppm_data", "ppm_voice"))
    priced = yearly.join(prices, on="year", how="left")
    data_rev = F.coalesce(F.col("data") * WEEKS_PER_YEAR * MB_PER_GB * F.col("ppm_data"), F.lit(0.0))
    voice_rev = F.coalesce(F.col("voice") * WEEKS_PER_YEAR * MINUTES_PER_KERLANG_WEEK * F.col("ppm_voice"), F.lit(0.0))
    out = priced.select("site_id", F.col("year").cast("int").alias("year"), data_rev.alias("data_revenue"), voice_rev.alias("voice_revenue"))
    return out.withColumn("net_revenue", (F.col("data_revenue") + F.col("voice_revenue")) * (1.0 - commission))


CLEAN_TRAFFIC_SQL = """
clean AS (
  SELECT site_id, week_date,
         CASE WHEN isnan(total_data_traffic_dl_gb) OR total_data_traffic_dl_gb IN (-1, 9999) THEN NULL
              ELSE total_data_traffic_dl_gb END AS data,
         CASE WHEN isnan(total_voice_traffic_kerlangs) OR total_voice_traffic_kerlangs IN (-1, 9999) THEN NULL
              ELSE total_voice_traffic_kerlangs END AS voice
  FROM (SELECT DISTINCT * FROM weekly_counters))
"""

SITE_ANNUAL_REVENUE_SQL = f"""
WITH {CLEAN_TRAFFIC_SQL},
wk AS (SELECT site_id, week_date, sum(data) AS data, sum(voice) AS voice FROM clean GROUP BY 1, 2),
yr AS (SELECT site_id, CAST(year(week_date) AS INTEGER) AS year, avg(data) AS data, avg(voice) AS voice FROM wk GROUP BY 1, 2),
p AS (
  SELECT yr.site_id, yr.year,
         coalesce(data * 52 * 1024 * ppm_data, 0.0) AS data_revenue,
         coalesce(voice * 52 * 60000 * ppm_voice, 0.0) AS voice_revenue
  FROM yr LEFT JOIN unit_prices u ON u.year = yr.year)
SELECT site_id, year, data_revenue, voice_revenue, (data_revenue + voice_revenue) * 0.89 AS net_revenue FROM p
"""


def project_flows(
    revenue: DataFrame,
    costs: DataFrame,
    action: str = STAND_IN_ACTION,
    first_year: int = FIRST_PLAN_YEAR,
    years: int = PLAN_YEARS,
    margin_share: float = MARGIN_SHARE,
) -> DataFrame:
    """One project per site: year 0 pays the action's capex, years 1..n earn a share of net revenue less opex.

    Revenue years are pivoted by conditional sums over a fixed year list, so the
    flows are built in one aggregation; the cost row is matched by an equi-join
    on the action label.
    """
    per_year = [
        F.sum(F.when(F.col("year") == first_year + t, F.col("net_revenue"))).alias(f"_y{t}") for t in range(years)
    ]
    projects = revenue.groupBy(F.col("site_id").alias("project")).agg(*per_year).withColumn("action", F.lit(action))
    # upgrade_costs has one row per action; the matching row is broadcast.
    cost = F.broadcast(costs.filter(F.col("action") == action).select("action", "capex", "yearly_urban_opex"))
    joined = projects.join(cost, on="action", how="inner")
    flows = [-F.col("capex")] + [
        margin_share * F.coalesce(F.col(f"_y{t}"), F.lit(0.0)) - F.col("yearly_urban_opex") for t in range(years)
    ]
    return joined.select("project", F.array(*flows).alias("flows"))


def _flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return project_flows(site_annual_revenue(spark, data_dir), tb.read(spark, data_dir, "upgrade_costs"))


def npv_per_project(spark: SparkSession, data_dir: str, rate: float = WACC) -> DataFrame:
    """Net present value of each project's yearly cash flows, discounted by year number."""
    return _flows(spark, data_dir).withColumn("npv", fin.npv("flows", rate))


NPV_PER_PROJECT_SQL = f"""
WITH rev AS ({SITE_ANNUAL_REVENUE_SQL}),
c AS (SELECT capex, yearly_urban_opex AS opex FROM upgrade_costs WHERE action = 'Add 1800'),
pr AS (
  SELECT site_id AS project,
         sum(CASE WHEN year = 2022 THEN net_revenue END) AS y1,
         sum(CASE WHEN year = 2023 THEN net_revenue END) AS y2,
         sum(CASE WHEN year = 2024 THEN net_revenue END) AS y3
  FROM rev GROUP BY 1),
f AS (
  SELECT project, -capex AS f0, 0.1 * coalesce(y1, 0) - opex AS f1, 0.1 * coalesce(y2, 0) - opex AS f2,
         0.1 * coalesce(y3, 0) - opex AS f3
  FROM pr, c)
SELECT project, [f0, f1, f2, f3] AS flows, f0 + f1 / 1.1 + f2 / pow(1.1, 2) + f3 / pow(1.1, 3) AS npv FROM f
"""


def irr_per_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Internal rate of return of each project, the root nearest zero, with years 0 and 1 merged."""
    flows = _flows(spark, data_dir)
    return flows.select("project", fin.irr(fin.merge_first_years("flows")).alias("irr"))


def payback_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated years until cumulative cash flow covers the investment; null when it never does."""
    return _flows(spark, data_dir).select("project", fin.payback("flows").alias("payback_years"))


PAYBACK_PERIOD_SQL = f"""
WITH p AS ({NPV_PER_PROJECT_SQL}),
x AS (SELECT project, -flows[1] AS inv, flows[2] AS f1, flows[3] AS f2, flows[4] AS f3 FROM p)
SELECT project,
  CASE WHEN inv <= 0 THEN 0.0
       WHEN f1 >= inv THEN 0 + inv / f1
       WHEN f1 + f2 >= inv THEN 1 + (inv - f1) / f2
       WHEN f1 + f2 + f3 >= inv THEN 2 + (inv - f1 - f2) / f3
  END AS payback_years
FROM x
"""


def rank_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects ranked by descending NPV with the running cumulative NPV and counts of winners and losers."""
    npvs = npv_per_project(spark, data_dir).select("project", "npv")
    ranked = fin.ranked_running_total(npvs, [F.col("npv").desc(), F.col("project").asc()], "npv")
    counts = npvs.agg(
        F.count_if(F.col("npv") > 0).alias("positives"), F.count_if(F.col("npv") < 0).alias("negatives")
    ).withColumn("_k", F.lit(1))
    # counts is a single aggregate row, broadcast to every project on a constant key.
    out = ranked.withColumn("_k", F.lit(1)).join(F.broadcast(counts), on="_k")
    return out.select(
        "rank",
        "project",
        "npv",
        F.col("running_total").alias("cumulative_npv"),
        F.col("positives").cast("bigint"),
        F.col("negatives").cast("bigint"),
    )


RANK_PORTFOLIO_SQL = f"""
WITH p AS ({NPV_PER_PROJECT_SQL})
SELECT CAST(row_number() OVER (ORDER BY npv DESC, project) AS INTEGER) AS rank, project, npv,
       sum(npv) OVER (ORDER BY npv DESC, project ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_npv,
       (SELECT count(*) FROM p WHERE npv > 0) AS positives,
       (SELECT count(*) FROM p WHERE npv < 0) AS negatives
FROM p
"""


def monthly_revenue_charges(
    spark: SparkSession, data_dir: str, charges_pct: dict[str, float] | None = None
) -> DataFrame:
    """Monthly 4G downlink and uplink revenue per site, with percentage charges summed into opex.

    Traffic is the site's month total of 4G rows (exact copies dropped, NaN,
    -1 and 9999 as null), priced at that year's data price per MB. Each charge
    is a percentage of the data revenue; ``opex`` is their sum.
    """
    rates = charges_pct or MONTHLY_CHARGES_PCT
    counters = _clean_traffic(tb.weekly(spark, data_dir), [tb.DATA, tb.DATA_UL]).filter(F.col("cell_tech") == "4G")
    monthly = counters.groupBy("site_id", F.trunc("week_date", "month").alias("month")).agg(
        F.sum(tb.DATA).alias("dl_gb"), F.sum(tb.DATA_UL).alias("ul_gb")
    )
    prices = F.broadcast(tb.read(spark, data_dir, "unit_prices").select("year", "ppm_data"))
    priced = monthly.withColumn("year", F.year("month")).join(prices, on="year", how="left")
    priced = priced.withColumns(
        {
            "dl_revenue": F.coalesce(F.col("dl_gb"), F.lit(0.0)) * MB_PER_GB * F.col("ppm_data"),
            "ul_revenue": F.coalesce(F.col("ul_gb"), F.lit(0.0)) * MB_PER_GB * F.col("ppm_data"),
        }
    ).withColumn("data_revenue", F.col("dl_revenue") + F.col("ul_revenue"))
    charge_cols = {f"charge_{k}": F.col("data_revenue") * (v / 100.0) for k, v in rates.items()}
    priced = priced.withColumns(charge_cols)
    opex = sum((F.col(c) for c in charge_cols), F.lit(0.0))
    return priced.withColumn("opex", opex).select(
        "site_id", "month", "dl_gb", "ul_gb", "ppm_data", "dl_revenue", "ul_revenue", "data_revenue", *charge_cols, "opex"
    )


def price_gain(gains: DataFrame, prices: DataFrame, keys: tuple[str, ...] = ("site_id", "event_week")) -> DataFrame:
    """Yearly sums of weekly GB gains and their revenue at that year's data price; unknown years earn 0."""
    yearly = gains.withColumn("year", F.year("week_date").cast("int"))
    # unit_prices holds one row per calendar year, so it is broadcast.
    priced = yearly.join(F.broadcast(prices.select("year", "ppm_data")), on="year", how="left")
    revenue = F.coalesce(F.col("gain") * MB_PER_GB * F.col("ppm_data"), F.lit(0.0))
    return priced.groupBy(*keys, "year").agg(F.sum("gain").alias("gain_gb"), F.sum(revenue).alias("revenue"))


def _priced_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    from towerlens.plans.upgrades import project_upgrade_gain

    return price_gain(project_upgrade_gain(spark, data_dir), tb.read(spark, data_dir, "unit_prices"))


def price_upgrade_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price each projected weekly traffic gain at that year's unit data price; years beyond the table earn 0."""
    return _priced_gains(spark, data_dir).select("site_id", "event_week", "year", "gain_gb", "revenue")


def split_box_mobile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each year's projected data gain into home-box and mobile parts by that year's weights."""
    gains = _priced_gains(spark, data_dir)
    weights = F.broadcast(tb.read(spark, data_dir, "unit_prices").select("year", "weight_box", "weight_mobile"))
    out = gains.join(weights, on="year", how="left")
    return out.select(
        "site_id",
        "event_week",
        "year",
        (F.col("gain_gb") * F.col("weight_box")).alias("box_gb"),
        (F.col("gain_gb") * F.col("weight_mobile")).alias("mobile_gb"),
    )


def yearly_growth(totals: DataFrame, year: str = "year", value: str = "total") -> DataFrame:
    """Year-on-year percentage change of a yearly total; null for the first year or a previous total of 0.

    The input holds one row per year, so its window spans the calendar only.
    """
    from pyspark.sql import Window

    prev = F.lag(value).over(Window.orderBy(year))
    growth = F.when(prev != 0, 100.0 * (F.col(value) - prev) / prev)
    return totals.withColumn("growth_pct", growth)


def yearly_gain_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-on-year percentage change of the total projected revenue gain."""
    totals = _priced_gains(spark, data_dir).groupBy("year").agg(F.sum("revenue").alias("total"))
    return yearly_growth(totals).select("year", "total", "growth_pct")


def _priced_sql() -> str:
    from towerlens.plans.upgrades import PROJECT_UPGRADE_GAIN_SQL

    return f"""
pg AS ({PROJECT_UPGRADE_GAIN_SQL}),
pr AS (
  SELECT pg.site_id, pg.event_week, CAST(year(pg.week_date) AS INTEGER) AS year, sum(pg.gain) AS gain_gb,
         sum(coalesce(pg.gain * 1024 * u.ppm_data, 0.0)) AS revenue
  FROM pg LEFT JOIN unit_prices u ON u.year = year(pg.week_date)
  GROUP BY pg.site_id, pg.event_week, year(pg.week_date))
"""


PRICE_UPGRADE_GAIN_SQL = f"""
WITH {_priced_sql()}
SELECT site_id, event_week, year, gain_gb, revenue FROM pr
"""

SPLIT_BOX_MOBILE_SQL = f"""
WITH {_priced_sql()}
SELECT pr.site_id, pr.event_week, pr.year, pr.gain_gb * u.weight_box AS box_gb, pr.gain_gb * u.weight_mobile AS mobile_gb
FROM pr LEFT JOIN unit_prices u ON u.year = pr.year
"""

YEARLY_GAIN_GROWTH_SQL = f"""
WITH {_priced_sql()},
t AS (SELECT year, sum(revenue) AS total FROM pr GROUP BY year),
l AS (SELECT year, total, lag(total) OVER (ORDER BY year) AS prev FROM t)
SELECT year, total, CASE WHEN prev <> 0 THEN 100.0 * (total - prev) / prev END AS growth_pct FROM l
"""


BASE_MONTHS = 12


def site_margin_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly margin each past upgrade adds to its site, from the site's own revenue and margin of the last 12 months.

    A priced traffic gain is taken to earn the share of margin that the site's revenue earned.
    """
    from towerlens.plans.upgrades import project_upgrade_gain

    gains = cut_lineage(project_upgrade_gain(spark, data_dir).select("site_id", "event_week", "week_date", "gain"))
    priced = price_gain(gains, tb.read(spark, data_dir, "unit_prices"))
    months = gains.groupBy("site_id", "event_week", F.year("week_date").alias("year")).agg(F.count_distinct(F.month("week_date")).cast("int").alias("months"))
    charges = cut_lineage(monthly_revenue_charges(spark, data_dir).select("site_id", "month", "data_revenue", "opex"))
    latest = F.broadcast(charges.select("month").distinct().orderBy(F.desc("month")).limit(BASE_MONTHS))
    base = charges.join(latest, on="month", how="left_semi").groupBy("site_id").agg(
        F.sum("data_revenue").alias("base_revenue"), F.sum(F.col("data_revenue") - F.col("opex")).alias("base_margin")
    )
    out = priced.join(months, on=["site_id", "event_week", "year"]).join(base, on="site_id", how="left")
    gain = F.try_divide(F.col("revenue"), F.col("base_revenue")) * F.col("base_margin")
    return out.select(
        *("site_id", "event_week", "year", "months", F.col("revenue").alias("revenue_gain"), "base_revenue", "base_margin"),
        gain.alias("margin_gain"),
    )


REVENUE_YEAR = 2024


def cluster_revenue(spark: SparkSession, data_dir: str, year: int = REVENUE_YEAR, commission: float = COMMISSION) -> DataFrame:
    """A year's box, mobile and voice revenue of the sites around each candidate site, net of commission."""
    from towerlens.plans.spatial import candidate_neighbour_ranks

    ranks = candidate_neighbour_ranks(spark, data_dir)
    members = ranks.select("candidate_id", F.explode(F.array_distinct(F.array_compact(F.array("neighbour_1", "neighbour_2")))).alias("site"))
    rows = tb.weekly(spark, data_dir).filter(F.year("week_date") == year).dropDuplicates()
    value = {c: F.coalesce(F.when(tb.null_nan(c) != tb.DATA_SENTINEL, tb.null_nan(c)), F.lit(0.0)) for c in (tb.DATA, tb.VOICE)}
    shared = F.coalesce(F.col("cell_tech") != "3G", F.lit(True))
    weekly = rows.groupBy(site_key("site_id").alias("site"), "week_date").agg(
        F.sum(F.when(shared, value[tb.DATA]).otherwise(0.0)).alias("shared_gb"),
        F.sum(F.when(shared, 0.0).otherwise(value[tb.DATA])).alias("mobile_gb"),
        F.sum(value[tb.VOICE]).alias("voice"),
    )
    parts = "shared_gb", "mobile_gb", "voice"
    per_week = members.join(weekly, on="site").groupBy("candidate_id", "week_date").agg(*[F.sum(c).alias(c) for c in parts])
    yearly = per_week.groupBy("candidate_id").agg(*[(F.avg(c) * WEEKS_PER_YEAR).alias(c) for c in parts])
    price = tb.read(spark, data_dir, "unit_prices").filter(F.col("year") == year).drop("year").withColumn("_k", F.lit(1))
    out = ranks.select("candidate_id", F.lit(1).alias("_k")).join(yearly, on="candidate_id", how="left")
    out = out.join(F.broadcast(price), on="_k", how="left")
    per_gb = MB_PER_GB * F.col("ppm_data")
    revenue = {
        "box_revenue": F.col("shared_gb") * F.col("weight_box") * per_gb,
        "mobile_revenue": (F.col("mobile_gb") + F.col("shared_gb") * F.col("weight_mobile")) * per_gb,
        "voice_revenue": F.col("voice") * MINUTES_PER_KERLANG_WEEK * F.col("ppm_voice"),
    }
    out = out.select("candidate_id", *[F.coalesce(v, F.lit(0.0)).alias(name) for name, v in revenue.items()])
    total = F.col("box_revenue") + F.col("mobile_revenue") + F.col("voice_revenue")
    return out.select("*", (total * commission).alias("commission"), (total * (1 - commission)).alias("net_revenue"))


def _cluster_revenue_sql() -> str:
    from towerlens.plans.spatial import CANDIDATE_NEIGHBOUR_RANKS_SQL

    return f"""
WITH ranks AS ({CANDIDATE_NEIGHBOUR_RANKS_SQL}),
members AS (SELECT candidate_id, neighbour_1 AS site FROM ranks UNION SELECT candidate_id, neighbour_2 FROM ranks),
t AS (
  SELECT upper(trim(site_id)) AS site, week_date, coalesce(cell_tech = '3G', false) AS only_mobile,
    CASE WHEN isnan(total_data_traffic_dl_gb) OR total_data_traffic_dl_gb = 9999 THEN 0 ELSE coalesce(total_data_traffic_dl_gb, 0) END AS gb,
    CASE WHEN isnan(total_voice_traffic_kerlangs) OR total_voice_traffic_kerlangs = 9999 THEN 0
         ELSE coalesce(total_voice_traffic_kerlangs, 0) END AS ke
  FROM (SELECT DISTINCT * FROM weekly_counters) WHERE year(week_date) = {REVENUE_YEAR}),
w AS (
  SELECT candidate_id, week_date, sum(CASE WHEN only_mobile THEN 0 ELSE gb END) AS shared, sum(CASE WHEN only_mobile THEN gb ELSE 0 END) AS mobile,
    sum(ke) AS ke
  FROM members JOIN t USING (site) GROUP BY 1, 2),
y AS (SELECT candidate_id, avg(shared) * 52 AS shared, avg(mobile) * 52 AS mobile, avg(ke) * 52 AS ke FROM w GROUP BY 1),
r AS (
  SELECT ranks.candidate_id, coalesce(shared * weight_box * 1024 * ppm_data, 0) AS box_revenue,
    coalesce((mobile + shared * weight_mobile) * 1024 * ppm_data, 0) AS mobile_revenue, coalesce(ke * 60000 * ppm_voice, 0) AS voice_revenue
  FROM ranks LEFT JOIN y USING (candidate_id) LEFT JOIN (SELECT * FROM unit_prices WHERE year = {REVENUE_YEAR}) ON true)
SELECT *, 0.11 * (box_revenue + mobile_revenue + voice_revenue) AS commission,
  0.89 * (box_revenue + mobile_revenue + voice_revenue) AS net_revenue FROM r
"""


CLUSTER_REVENUE_SQL = _cluster_revenue_sql()
