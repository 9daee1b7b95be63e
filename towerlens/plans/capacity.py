"""Capacity planning jobs: planned band upgrades, the uplift model, scored uplift, valuation and the full plan.

Stage three turns congestion into planned upgrades (a band per site, dated at
the first congested week) and their future clusters; stage five builds the
same features for past upgrades (training) and planned ones (scoring); the
uplift model learns post-upgrade cluster traffic; valuation projects, prices
and discounts the uplift of every planned upgrade.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.operators import congestion as cg
from towerlens.operators import finance as fin
from towerlens.operators import preparation as pp
from towerlens.operators import spatial as sp
from towerlens.operators import uplift as ul
from towerlens.operators import upgrades as up
from towerlens.plans import economics as ec
from towerlens.plans import upgrades as upl
from towerlens.session import job_folder, output_root
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage, write_table

UPGRADE_WEEK = "2024-06-03"
WACC = 0.10
HORIZON_YEARS = 6


def planned_upgrades(spark: SparkSession, data_dir: str, upgrade_week: str = UPGRADE_WEEK) -> DataFrame:
    """One planned upgrade per (site, chosen band): the band choice of its congested cells, dated at the first congestion."""
    counters = tb.weekly(spark, data_dir)
    first = cg.first_congestion(counters, upgrade_week)
    ratios = cg.device_ratio(tb.read(spark, data_dir, "device_counts"))
    return dated_upgrades(cg.choose_bands(first, counters, ratios))


def dated_upgrades(choices: DataFrame) -> DataFrame:
    """One row per site and chosen band, dated at the first congested week of its cells; densification is left out."""
    banded = choices.filter(F.col("choice").isNotNull() & (F.col("choice") != "densification"))
    plan = banded.groupBy("site_id", "choice").agg(F.min("first_week").alias("event_week"))
    tech = F.when(F.col("choice").startswith("U"), F.lit("3G")).otherwise(F.lit("4G"))
    return plan.withColumn("bands", F.array("choice")).withColumn("techs", F.array(tech))


def _members(spark: SparkSession, data_dir: str, events: DataFrame) -> DataFrame:
    pts = tb.site_points(tb.site_cells(spark, data_dir))
    near = sp.nearest_within(pts, upl.NEIGHBOUR_RADIUS_KM, upl.NEIGHBOURS).withColumnRenamed("site", "site_id")
    return up.cluster_members(events, near)


def _site_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean counters per site, week and technology, stored. Functions take it as ``weeks`` where it is there already."""
    return cut_lineage(up.site_tech_weeks(tb.clean_counters(tb.weekly(spark, data_dir))))


def _features(
    spark: SparkSession, data_dir: str, events: DataFrame, training: bool, service: str = tb.DATA, weeks: DataFrame | None = None
) -> DataFrame:
    """Feature rows of the given events; the small event and membership tables are checkpointed
    so the counter scan is not re-planned through their windows in every branch."""
    weeks = _site_weeks(spark, data_dir) if weeks is None else weeks
    # The traffic column holds the given service, data or voice.
    weeks = weeks.withColumn(tb.DATA, F.col(service))
    events = cut_lineage(events)
    members = cut_lineage(_members(spark, data_dir, events))
    traffic = up.cluster_traffic(weeks, members)
    # Two planned bands of one site in one week share their window: statistics are per (site, week).
    keys = events.select("site_id", "event_week").distinct()
    stats = up.window_features(keys, traffic, require_target=training)
    cap = up.capacity_before(weeks, keys)
    feats = ul.assemble(events.select("site_id", "event_week", "bands", "techs"), stats, cap)
    if training:
        feats = feats.filter(F.col("target").isNotNull() & (F.col("weeks_before") > 0))
    return feats


def training_rows(spark: SparkSession, data_dir: str, service: str = tb.DATA, weeks: DataFrame | None = None) -> DataFrame:
    """Feature rows of past upgrades, with the post-upgrade target."""
    events, _ = up.past_upgrade_events(tb.clean_counters(tb.weekly(spark, data_dir)))
    return _features(spark, data_dir, events, training=True, service=service, weeks=weeks)


def scoring_rows(
    spark: SparkSession, data_dir: str, planned: DataFrame, service: str = tb.DATA, weeks: DataFrame | None = None
) -> DataFrame:
    """Feature rows of planned upgrades with their ``choice`` and week, from the weeks before.

    An upgrade planned further ahead than the counters reach is described by the newest weeks.
    """
    newest = tb.weekly(spark, data_dir).agg(F.max("week_date").cast("date")).first()[0]
    planned = cut_lineage(planned)
    events = planned.withColumn("event_week", F.least("event_week", F.date_add(F.lit(newest).cast("date"), 7)))
    # A planned event adds exactly its chosen band.
    feats = _features(spark, data_dir, events, training=False, service=service, weeks=weeks).withColumn("choice", F.col("bands")[0])
    planned_weeks = planned.select("site_id", "choice", "event_week")
    return feats.drop("event_week").join(planned_weeks, on=["site_id", "choice"])


def fit_uplift(
    spark: SparkSession, data_dir: str, service: str = tb.DATA, weeks: DataFrame | None = None
) -> tuple[PipelineModel | None, DataFrame]:
    """The uplift model fitted on the training split, and the training rows tagged with their split."""
    rows = training_rows(spark, data_dir, service, weeks)
    rows = rows.withColumn("split", F.when(ul.is_test(["site_id", "event_week"]), "test").otherwise("train"))
    # A reliable checkpoint: the model fit and its metrics start from stored rows, not the whole lineage.
    rows = cut_lineage(rows)
    train = rows.filter(F.col("split") == "train")
    if train.limit(2).count() < 2:
        return None, rows
    return ul.fit(train), rows


def _model_root(spark: SparkSession, data_dir: str, root: str | None, service: str = tb.DATA) -> str:
    of = "" if service == tb.DATA else f"_{service}"
    return f"{root}/models/uplift{of}" if root else model_folder(spark, f"uplift_model{of}", data_dir)


def model_folder(spark: SparkSession, job: str, data_dir: str) -> str:
    """Folder for the models of a job on this input as of its newest week, so that new weeks lead to a new model."""
    newest = tb.read(spark, data_dir, "weekly_counters").agg(F.max("week_date").cast("date")).first()[0]
    return f"{job_folder(spark, job, data_dir)}/{newest}"


def latest_run(spark: SparkSession, folder: str, last_part: str) -> str | None:
    """Path of the newest finished run under ``folder`` (run ids sort by time), or None.

    A run is finished once ``last_part``, the table it writes last, is complete.
    """
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    path = hadoop_path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    names = [st.getPath().getName() for st in fs.listStatus(path) if st.isDirectory()]
    runs = sorted(name for name in names if fs.exists(hadoop_path(f"{folder}/{name}/{last_part}/_SUCCESS")))
    return f"{folder}/{runs[-1]}" if runs else None


def uplift_model(
    spark: SparkSession, data_dir: str, service: str = tb.DATA, weeks: DataFrame | None = None
) -> PipelineModel | None:
    """The newest saved uplift model of this input, trained and saved first when there is none."""
    folder = _model_root(spark, data_dir, None, service)
    run = latest_run(spark, folder, "importances")
    if run is None:
        train_uplift_model(spark, data_dir, service=service, weeks=weeks)
        run = latest_run(spark, folder, "importances")
    return PipelineModel.load(f"{run}/model") if run else None


def train_uplift_model(
    spark: SparkSession, data_dir: str, root: str | None = None, service: str = tb.DATA, weeks: DataFrame | None = None
) -> DataFrame:
    """Boosted trees predicting post-upgrade cluster traffic, with train and test error metrics.

    Saves the fitted model, its metrics and its feature importances under a run id.
    """
    model, rows = fit_uplift(spark, data_dir, service, weeks)
    schema = "split string, rows bigint, mae double, mape double, r2 double"
    if model is None:
        return spark.createDataFrame([], schema)
    run_id = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    base = f"{_model_root(spark, data_dir, root, service)}/{run_id}"
    model.write().overwrite().save(f"{base}/model")
    scored = model.transform(rows)
    metrics = [ul.metrics(scored.filter(F.col("split") == split), split) for split in ("train", "test")]
    out = write_table(metrics[0].unionByName(metrics[1]), f"{base}/metrics")
    importances = model.stages[-1].featureImportances.toArray().tolist()
    spark.createDataFrame(list(zip(ul.FEATURES, importances)), "feature string, importance double").write.mode(
        "overwrite"
    ).parquet(f"{base}/importances")
    return out


def score_upgrade_uplift(
    spark: SparkSession, data_dir: str, planned: DataFrame | None = None, service: str = tb.DATA, weeks: DataFrame | None = None
) -> DataFrame:
    """Predicted traffic after each planned upgrade; uplift is the prediction less mean traffic before, floored at 0.

    ``planned`` has the upgrades of :func:`dated_upgrades`; by default those that past
    congestion asks for. A cluster with no traffic in the weeks before counts a mean of 0.
    """
    weeks = _site_weeks(spark, data_dir) if weeks is None else weeks
    model = uplift_model(spark, data_dir, service, weeks)
    schema = "site_id string, choice string, event_week date, mean_before double, prediction double, uplift double"
    if model is None:
        return spark.createDataFrame([], schema)
    planned = planned_upgrades(spark, data_dir) if planned is None else planned
    scored = model.transform(cut_lineage(scoring_rows(spark, data_dir, planned, service, weeks)))
    mean_before = F.when(F.col("mean_before") == ul.MISSING, F.lit(0.0)).otherwise(F.col("mean_before"))
    out = scored.withColumn("mean_before", mean_before).withColumn(
        "uplift", F.greatest(F.lit(0.0), F.col("prediction") - F.col("mean_before"))
    )
    return out.select("site_id", "choice", "event_week", "mean_before", "prediction", "uplift")


LEAST_WEEKS = 10


def project_planned_gains(
    spark: SparkSession, data_dir: str, data_scored: DataFrame | None = None, weeks: DataFrame | None = None
) -> DataFrame:
    """Data and voice gain of every planned upgrade over 260 weeks, in one table.

    Each service has its own model of past upgrades and its own regional trend. Sites
    with less than ten weeks of rows or without data traffic are left out; a service
    without model or features gains nothing. ``data_scored`` holds the result of
    :func:`score_upgrade_uplift` for data traffic where it is already stored.
    """
    weeks = _site_weeks(spark, data_dir) if weeks is None else weeks
    known = weeks.groupBy("site_id").agg(F.count_distinct("week_date").alias("weeks"), F.max("most_data").alias("most"))
    known = known.filter((F.col("weeks") >= LEAST_WEEKS) & (F.col("most") > 0)).select("site_id")
    planned = cut_lineage(planned_upgrades(spark, data_dir).join(known, on="site_id", how="left_semi"))
    regions = tb.site_regions(tb.site_cells(spark, data_dir))
    keys = ("site_id", "event_week", "choice")
    placed = planned.select(*keys).join(regions, on=site_key("site_id") == F.col("site"), how="left").drop("site")
    gains = []
    for service, name in ((tb.DATA, "data_gain"), (tb.VOICE, "voice_gain")):
        stored = data_scored if service == tb.DATA else None
        scored = score_upgrade_uplift(spark, data_dir, planned, service, weeks) if stored is None else stored
        scored = scored.select("site_id", "choice", "uplift")
        uplift = placed.join(scored, on=["site_id", "choice"], how="left").withColumn("uplift", F.coalesce("uplift", F.lit(0.0)))
        rates = upl.growth_rates(upl.regional_trend(weeks.withColumn(tb.DATA, F.col(service)), regions))
        gains.append(upl.project_gain(uplift, rates, keys=keys).withColumnRenamed("gain", name).drop("event_week"))
    both = gains[0].join(gains[1].drop("week_date"), on=["site_id", "choice", "w"])
    return both.select("site_id", "choice", "w", "week_date", "data_gain", "voice_gain")


def build_uplift_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capacity stage five: typology, event-window and capacity features of past and planned upgrade clusters.

    Past upgrades carry their target for training; planned ones have none and
    are scored. Typology counts the cluster's site-band pairs before the event.
    """
    rows = tb.clean_counters(tb.weekly(spark, data_dir))
    past, _ = up.past_upgrade_events(rows)
    past = past.select("site_id", "event_week", "bands", "techs")
    planned = planned_upgrades(spark, data_dir).select("site_id", "event_week", "bands", "techs")
    parts = []
    for kind, events, training in (("past", past, True), ("planned", planned, False)):
        feats = _features(spark, data_dir, events, training)
        typ = up.typology(rows, events, _members(spark, data_dir, events))
        parts.append(feats.join(typ, on=["site_id", "event_week"], how="left").withColumn("kind", F.lit(kind)))
    out = parts[0].unionByName(parts[1], allowMissingColumns=True)
    return out.select("kind", "site_id", "event_week", "bands", "techs", "pairs_3g", "pairs_4g", "neighbours", *ul.FEATURES, "target")


def plan_band_upgrades(spark: SparkSession, data_dir: str, upgrade_week: str = UPGRADE_WEEK) -> DataFrame:
    """Capacity stage three: congested cells, the band each site adds, and the future upgrade cluster of each site.

    Forecast weeks are checked for congestion together with the history; the
    cluster is the site and its nearest neighbours within 3.5 km.
    """
    from towerlens.plans.forecasting import forecast_cell_traffic

    counters = tb.weekly(spark, data_dir)
    fc = forecast_cell_traffic(spark, data_dir)
    future = fc.groupBy("cell_name", "week_date").pivot("kpi", [tb.QUEUE, tb.THROUGHPUT]).agg(F.first("forecast"))
    attrs = counters.groupBy("cell_name").agg(
        F.max_by(F.struct("site_id", "cell_tech", "cell_band"), F.struct("week_date", "extracted_at")).alias("a")
    )
    future = future.join(attrs, on="cell_name").select(
        "week_date",
        "cell_name",
        F.col("a.cell_tech").alias("cell_tech"),
        F.col("a.cell_band").alias("cell_band"),
        F.col("a.site_id").alias("site_id"),
        F.col(tb.QUEUE),
        F.col(tb.THROUGHPUT),
        F.lit(None).cast("timestamp").alias("extracted_at"),
    )
    history = counters.select(*future.columns)
    horizon_end = fc.agg(F.max("week_date")).first()[0]
    first = cg.first_congestion(history.unionByName(future), str(horizon_end or upgrade_week))
    ratios = cg.device_ratio(tb.read(spark, data_dir, "device_counts"))
    choices = cg.choose_bands(first, counters, ratios)
    pts = tb.site_points(tb.site_cells(spark, data_dir))
    near = sp.nearest_within(pts, upl.NEIGHBOUR_RADIUS_KM, upl.NEIGHBOURS)
    keys = near.groupBy("site").agg(
        F.array_join(F.concat(F.array(F.first("site")), F.transform(F.array_sort(F.collect_list(F.struct("rank", "neighbour"))), lambda x: x["neighbour"])), "_").alias("cluster_key")
    )
    out = choices.join(keys, on=site_key("site_id") == F.col("site"), how="left").drop("site")
    return out.withColumn("cluster_key", F.coalesce("cluster_key", site_key("site_id")))


def _first_projected(event_week: str = "event_week") -> Column:
    """The date of an upgrade's first projected week, whose year is the first of its valuation."""
    return F.date_add(event_week, 7)


def _valued_by_year(
    spark: SparkSession, data_dir: str, rate: float, years: int, scored: DataFrame, weeks: DataFrame | None = None
) -> DataFrame:
    """Each scored upgrade with its costs, the arrays ``revenues`` and ``opexes`` by year, ``flows``, ``npv`` and ``irr``."""
    cells = tb.site_cells(spark, data_dir)
    regions = tb.site_regions(cells)
    uplift = scored.select("site_id", "event_week", "choice", "uplift").join(
        regions, on=site_key("site_id") == F.col("site"), how="left"
    ).drop("site")
    rates = upl.growth_rates(upl.regional_traffic_trend(spark, data_dir, weeks))
    keys = ("site_id", "event_week", "choice")
    gains = upl.project_gain(uplift.select(*keys, "uplift", "region"), rates, keys=keys)
    priced = ec.price_gain(gains, tb.read(spark, data_dir, "unit_prices"), keys=keys)
    priced = priced.withColumn("t", F.col("year") - F.year(_first_projected()) + 1).filter(F.col("t").between(1, years))
    rural = (
        tb.newest_snapshot(cells).groupBy(site_key("site_id").alias("site")).agg(F.max((F.col("area_type") == "RURAL").cast("int")).alias("rural"))
    )
    costs = pp.cost_bands(tb.read(spark, data_dir, "upgrade_costs")).filter(F.col("band").isNotNull())
    plan = scored.select("site_id", "event_week", "choice").join(F.broadcast(costs), on=F.col("choice") == F.col("band"), how="left")
    plan = plan.join(rural, on=site_key("site_id") == F.col("site"), how="left").drop("site")
    plan = plan.withColumn("opex", F.when(F.col("rural") == 1, F.col("yearly_rural_opex")).otherwise(F.col("yearly_urban_opex")))
    span = range(1, years + 1)
    per_year = priced.groupBy(*keys).agg(*[F.sum(F.when(F.col("t") == t, F.col("revenue"))).alias(f"_r{t}") for t in span])
    revenues = [F.coalesce(F.col(f"_r{t}"), F.lit(0.0)) for t in span]
    opexes = [F.coalesce("opex", F.lit(0.0)) * fin.active_share(_first_projected(), t, upl.PROJECTION_WEEKS) for t in span]
    flows = [revenue * (1 - ec.COMMISSION) - opex for revenue, opex in zip(revenues, opexes)]
    out = plan.join(per_year, on=list(keys), how="left").withColumns(
        {"revenues": F.array(*revenues), "opexes": F.array(*opexes), "flows": F.array(-F.coalesce(F.col("capex"), F.lit(0.0)), *flows)}
    )
    return out.select(*keys, "capex", "revenues", "opexes", "flows", fin.npv("flows", rate).alias("npv"), fin.irr("flows").alias("irr"))


def _total(values: Column | str) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def value_upgrades(
    spark: SparkSession,
    data_dir: str,
    rate: float = WACC,
    years: int = HORIZON_YEARS,
    scored: DataFrame | None = None,
    weeks: DataFrame | None = None,
) -> DataFrame:
    """Capacity valuation: revenue gain, opex, capex, yearly cash flows, NPV, IRR and EBITDA per planned upgrade.

    The scored uplift is projected over 260 weeks with the region's capped
    trend and priced per year; net of commission it is the margin gain. Opex
    depends on the band and on the site being rural or urban, and is charged for
    the months in which the gain is counted; capex falls in year 0. EBITDA is the
    margin gain less opex, the sum of all flows but the capex.
    Years run from the year of the first projected week. ``scored`` holds the result of
    :func:`score_upgrade_uplift` where it is already stored.
    """
    weeks = _site_weeks(spark, data_dir) if weeks is None else weeks
    scored = score_upgrade_uplift(spark, data_dir, weeks=weeks) if scored is None else scored
    return _valued_by_year(spark, data_dir, rate, years, scored, weeks).select(
        "site_id",
        "choice",
        "event_week",
        "capex",
        _total("revenues").alias("revenue_gain"),
        _total("opexes").alias("opex_total"),
        _total(F.slice("flows", 2, years)).alias("ebitda"),
        "flows",
        "npv",
        "irr",
    )


# Columns of the business plan that are repeated for each year.
PLAN_FIGURES = ["data_gb", "voice_ke", "price_data", "price_voice", "revenue", "opex", "cash_flow"]


def upgrade_business_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One wide row per planned upgrade for the finance team, with the figures of years 1 to 6 side by side.

    Year 1 is that of the first projected week. Gains, prices, revenue, opex and cash flow are 0
    in years without projected weeks, and where a year has no price. The revenues add up to the upgrade's revenue gain in
    :func:`value_upgrades`, the cash flows to its EBITDA.
    """
    weeks = _site_weeks(spark, data_dir)
    scored = cut_lineage(score_upgrade_uplift(spark, data_dir, weeks=weeks))
    valued = cut_lineage(_valued_by_year(spark, data_dir, WACC, HORIZON_YEARS, scored, weeks))
    year = F.year("week_date").alias("year")
    gains = project_planned_gains(spark, data_dir, scored, weeks).groupBy("site_id", "choice", year)
    gains = gains.agg(F.sum("data_gain").alias("data_gb"), F.sum("voice_gain").alias("voice_ke"))
    prices = tb.read(spark, data_dir, "unit_prices").select("year", F.col("ppm_data").alias("price_data"), F.col("ppm_voice").alias("price_voice"))

    by_year = F.posexplode(F.arrays_zip("revenues", "opexes", F.slice("flows", 2, HORIZON_YEARS).alias("flow"))).alias("t", "v")
    rows = valued.select("site_id", "choice", "event_week", by_year).select(
        "site_id",
        "choice",
        "t",
        (F.year(_first_projected()) + F.col("t")).alias("year"),
        F.year(F.date_add("event_week", 7 * upl.PROJECTION_WEEKS)).alias("last_year"),
        F.col("v.revenues").alias("revenue"),
        F.col("v.opexes").alias("opex"),
        F.col("v.flow").alias("cash_flow"),
    )
    # unit_prices holds one row per calendar year.
    rows = rows.join(F.broadcast(prices), "year", "left").join(gains, ["site_id", "choice", "year"], "left")
    projected = F.col("year") <= F.col("last_year")
    wide = rows.groupBy("site_id", "choice").agg(
        *[
            F.coalesce(F.max(F.when((F.col("t") == t) & projected, F.col(name))), F.lit(0.0)).cast("double").alias(f"{name}_{t + 1}")
            for name in PLAN_FIGURES
            for t in range(HORIZON_YEARS)
        ]
    )
    return valued.select("site_id", "choice", F.col("capex").cast("double").alias("capex"), "npv").join(wide, ["site_id", "choice"])


def run_capacity_plan(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Capacity planning end to end, from counters to the valued upgrade plan, with every stage stored.

    Each stage reads the stored table of the one before: forecasts decide which
    cells congest and when, that plan is scored, and its uplift is valued.
    """
    from towerlens.plans.preparation import prepare_capacity_panel

    base = f"{root or output_root(spark)}/capacity_plan"
    write_table(prepare_capacity_panel(spark, data_dir), f"{base}/panel")
    bands = write_table(plan_band_upgrades(spark, data_dir), f"{base}/band_plan")
    weeks = _site_weeks(spark, data_dir)
    write_table(train_uplift_model(spark, data_dir, weeks=weeks), f"{base}/uplift_model_metrics")
    uplift = write_table(score_upgrade_uplift(spark, data_dir, dated_upgrades(bands), weeks=weeks), f"{base}/uplift")
    return write_table(value_upgrades(spark, data_dir, scored=uplift, weeks=weeks), f"{base}/valuation")
