"""Past band upgrades and their effect on traffic.

An upgrade is a cell that appears after its site's first week. Raw events are
(site, start week) groups of such cells; events less than four weeks apart
merge into one, dated at the later week. Windows around an event are built by
exploding each event into the handful of week keys it needs and equi-joining
on (site, week), so no (row, event) product is ever formed; aggregates run
before any membership join so that only one row per site and week is copied.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from towerlens.functions.codes import site_key
from towerlens.sources import tables as tb
from towerlens.sources.sinks import cut_lineage

MERGE_DAYS = 28
LOW_BANDS = ["L700", "L800", "U900"]


def cell_starts(rows: DataFrame) -> DataFrame:
    """(site_id, cell_name, start, bands, techs) per cell of each site, from de-duplicated rows."""
    return rows.groupBy("site_id", "cell_name").agg(
        F.min("week_date").alias("start"),
        F.collect_set("cell_band").alias("bands"),
        F.collect_set("cell_tech").alias("techs"),
    )


def past_upgrade_events(rows: DataFrame, merge_days: int = MERGE_DAYS) -> tuple[DataFrame, DataFrame]:
    """Merged upgrade events and the membership of new cells in them.

    Returns ``(events, new_cells)``: events carry site_id, event_week,
    first_week (earliest raw week), bands, techs, new_cells and affected_cells;
    new_cells carries (site_id, event_week, cell_name, start, bands).
    """
    # Stored, since the steps below read it several times and it is far smaller than the rows.
    cells = cut_lineage(cell_starts(rows).filter(F.col("site_id").isNotNull()))
    site_start = cells.groupBy("site_id").agg(F.min("start").alias("_site_start"))
    new = cells.join(site_start, on="site_id").filter(F.col("start") > F.col("_site_start")).drop("_site_start")
    raw = new.select("site_id", "start").distinct()
    w = Window.partitionBy("site_id").orderBy("start")
    gap = F.datediff(F.col("start"), F.lag("start").over(w))
    raw = raw.withColumn("_new", F.when(gap.isNull() | (gap >= merge_days), 1).otherwise(0))
    raw = raw.withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = raw.groupBy("site_id", "_session").agg(
        F.max("start").alias("event_week"), F.min("start").alias("first_week")
    )
    members = raw.select("site_id", "start", "_session").join(sessions, on=["site_id", "_session"])
    new_cells = new.join(members.select("site_id", "start", "event_week", "first_week"), on=["site_id", "start"])
    events = new_cells.groupBy("site_id", "event_week", "first_week").agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("bands")))).alias("bands"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("techs")))).alias("techs"),
        F.count_distinct("cell_name").alias("new_cells"),
    )
    # Cells started before each event's first raw week, by a running count over
    # cell starts and event markers of the same site (markers sort first on ties).
    marks = cells.select(
        "site_id", F.col("start").alias("_d"), F.lit(1).alias("_c"), F.lit(None).cast("date").alias("event_week")
    )
    evm = events.select("site_id", F.col("first_week").alias("_d"), F.lit(0).alias("_c"), "event_week")
    wr = Window.partitionBy("site_id").orderBy("_d", "_c").rowsBetween(Window.unboundedPreceding, 0)
    affected = (
        marks.unionByName(evm)
        .withColumn("affected_cells", F.sum("_c").over(wr))
        .filter(F.col("_c") == 0)
        .select("site_id", "event_week", F.col("affected_cells").cast("bigint"))
    )
    events = events.join(affected, on=["site_id", "event_week"])
    return events, new_cells.select("site_id", "event_week", "cell_name", "start", "bands")


def event_weeks(events: DataFrame, rel_from: int, rel_to: int, key: Column | None = None) -> DataFrame:
    """One row per event and relative week in [rel_from, rel_to]: adds ``rel`` and ``week_date``."""
    out = events.withColumn("rel", F.explode(F.sequence(F.lit(rel_from), F.lit(rel_to))))
    out = out.withColumn("week_date", F.date_add("event_week", F.col("rel") * 7))
    if key is not None:
        out = out.withColumn("_key", key)
    return out


def configuration_changes(rows: DataFrame, events: DataFrame) -> DataFrame:
    """Bands an event added: distinct cells per band the week before vs the week of the event.

    Keeps bands whose count rose from zero.
    """
    ev = events.select("site_id", "event_week")
    keys = ev.withColumn("_which", F.explode(F.array(F.lit(-1), F.lit(0)))).withColumn(
        "week_date", F.date_add("event_week", F.col("_which") * 7)
    )
    hit = keys.join(rows.select("site_id", "week_date", "cell_name", "cell_band"), on=["site_id", "week_date"])
    counts = hit.groupBy("site_id", "event_week", F.col("cell_band").alias("band")).agg(
        F.count_distinct(F.when(F.col("_which") == -1, F.col("cell_name"))).alias("_before"),
        F.count_distinct(F.when(F.col("_which") == 0, F.col("cell_name"))).alias("cells_after"),
    )
    return counts.filter((F.col("cells_after") > F.col("_before")) & (F.col("_before") == 0)).select(
        "site_id", "event_week", "band", F.col("cells_after").cast("bigint")
    )


def traffic_per_band(rows: DataFrame, events: DataFrame, new_cells: DataFrame, added: DataFrame) -> DataFrame:
    """Mean weekly data traffic in weeks 5 to 8 of the old cells plus each added band's new cells."""
    cells = cell_starts(rows).select("site_id", "cell_name", "start", "bands")
    old = (
        added.join(events.select("site_id", "event_week", "first_week"), on=["site_id", "event_week"])
        .join(cells, on="site_id")
        .filter(F.col("start") < F.col("first_week"))
        .select("site_id", "event_week", "band", "cell_name")
    )
    fresh = (
        added.join(new_cells, on=["site_id", "event_week"])
        .filter(F.array_contains("bands", F.col("band")))
        .select("site_id", "event_week", "band", "cell_name")
    )
    members = old.unionByName(fresh).distinct()
    weeks = event_weeks(added.select("site_id", "event_week", "band"), 5, 8)
    data = rows.select("site_id", "week_date", "cell_name", tb.DATA)
    hit = weeks.join(data, on=["site_id", "week_date"]).join(members, on=["site_id", "event_week", "band", "cell_name"])
    weekly = hit.groupBy("site_id", "event_week", "band", "week_date").agg(F.sum(tb.DATA).alias("_sum"))
    return weekly.groupBy("site_id", "event_week", "band").agg(
        F.count(F.lit(1)).alias("weeks"), F.avg("_sum").alias("mean_traffic")
    )


def cluster_members(events: DataFrame, neighbours: DataFrame) -> DataFrame:
    """(cluster_site, member): each event site (by site key) and its neighbours."""
    sites = events.select(site_key("site_id").alias("cluster_site")).distinct()
    own = sites.select("cluster_site", F.col("cluster_site").alias("member"))
    near = neighbours.select(F.col("site_id").alias("cluster_site"), F.col("neighbour").alias("member"))
    return own.unionByName(near.join(sites, on="cluster_site", how="left_semi")).distinct()


def site_tech_weeks(rows: DataFrame) -> DataFrame:
    """Per site id, week and technology: number of rows, traffic sums, largest data traffic, mean queue and throughput."""
    queue, throughput = tb.null_nan(tb.QUEUE), tb.null_nan(tb.THROUGHPUT)
    return rows.groupBy("site_id", "week_date", F.col("cell_tech").alias("tech")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(tb.DATA).alias(tb.DATA),
        F.sum(tb.VOICE).alias(tb.VOICE),
        F.max(tb.DATA).alias("most_data"),
        F.avg(F.when(queue != -1.0, queue)).alias("queue"),
        F.avg(F.when(throughput != -1.0, throughput)).alias("throughput"),
    )


def cluster_traffic(weeks: DataFrame, members: DataFrame) -> DataFrame:
    """Weekly data traffic and row counts per cluster and technology, plus 'ALL', from :func:`site_tech_weeks`.

    Only these sums are copied to the clusters a site belongs to.
    """
    per_site = weeks.groupBy(site_key("site_id").alias("member"), "week_date", "tech").agg(
        F.sum("rows").alias("rows"), F.sum(tb.DATA).alias("data_dl_gb")
    )
    joined = per_site.join(members, on="member")
    by_tech = joined.filter(F.col("tech").isin("3G", "4G")).groupBy("cluster_site", "week_date", "tech").agg(
        F.sum("rows").alias("rows"), F.sum("data_dl_gb").alias("data_dl_gb")
    )
    total = joined.groupBy("cluster_site", "week_date").agg(
        F.sum("rows").alias("rows"), F.sum("data_dl_gb").alias("data_dl_gb")
    ).withColumn("tech", F.lit("ALL"))
    return by_tech.unionByName(total).select(
        "cluster_site", "week_date", "tech", F.col("rows").cast("bigint"), "data_dl_gb"
    )


def window_features(events: DataFrame, traffic: DataFrame, require_target: bool = True) -> DataFrame:
    """Statistics of weekly cluster traffic in weeks -8..-1 and the mean in weeks 9..12 as target.

    For training, events without a target or without a week before are dropped;
    for scoring (``require_target=False``) every event with a week before is kept.
    """
    weeks = event_weeks(events.select("site_id", "event_week"), -8, 12, site_key("site_id")).filter(
        (F.col("rel") < 0) | (F.col("rel") >= 9)
    )
    vals = traffic.filter(F.col("tech") == "ALL").select(F.col("cluster_site").alias("_key"), "week_date", "data_dl_gb")
    hit = weeks.join(vals, on=["_key", "week_date"])
    before = F.when(F.col("rel") < 0, F.col("data_dl_gb"))
    after = F.when(F.col("rel") >= 9, F.col("data_dl_gb"))
    feats = hit.groupBy("site_id", "event_week").agg(
        F.count(before).alias("weeks_before"),
        F.avg(before).alias("mean_before"),
        F.stddev_samp(before).alias("std_before"),
        F.median(before).alias("median_before"),
        F.min(before).alias("min_before"),
        F.max(before).alias("max_before"),
        F.avg(after).alias("target"),
    )
    if require_target:
        return feats.filter((F.col("weeks_before") > 0) & F.col("target").isNotNull())
    return feats


def capacity_before(weeks: DataFrame, events: DataFrame) -> DataFrame:
    """Mean of weekly site means of queue and throughput over weeks -8..-1, per event and technology.

    ``weeks`` comes from :func:`site_tech_weeks`.
    """
    hit = event_weeks(events.select("site_id", "event_week"), -8, -1).join(weeks, on=["site_id", "week_date"])
    return hit.groupBy("site_id", "event_week", "tech").agg(
        F.avg("queue").alias("queue_before"), F.avg("throughput").alias("throughput_before")
    )


def typology(rows: DataFrame, events: DataFrame, members: DataFrame) -> DataFrame:
    """Distinct (member, band) pairs per technology seen before each event, and the neighbour count."""
    first_seen = rows.groupBy(site_key("site_id").alias("member"), "cell_tech", "cell_band").agg(
        F.min("week_date").alias("_first")
    )
    ev = events.select("site_id", "event_week", site_key("site_id").alias("cluster_site"))
    pairs = ev.join(members, on="cluster_site").join(first_seen, on="member").filter(F.col("_first") < F.col("event_week"))
    pair = F.concat_ws("\u0001", "member", "cell_band")
    counted = pairs.groupBy("site_id", "event_week").agg(
        F.count_distinct(F.when(F.col("cell_tech") == "3G", pair)).alias("pairs_3g"),
        F.count_distinct(F.when(F.col("cell_tech") == "4G", pair)).alias("pairs_4g"),
    )
    nb = members.filter(F.col("member") != F.col("cluster_site")).groupBy("cluster_site").agg(
        F.count(F.lit(1)).alias("neighbours")
    )
    out = ev.join(counted, on=["site_id", "event_week"], how="left").join(nb, on="cluster_site", how="left")
    return out.select(
        "site_id",
        "event_week",
        F.coalesce("pairs_3g", F.lit(0)).cast("bigint").alias("pairs_3g"),
        F.coalesce("pairs_4g", F.lit(0)).cast("bigint").alias("pairs_4g"),
        F.coalesce("neighbours", F.lit(0)).cast("bigint").alias("neighbours"),
    )


def interfering(events: DataFrame, near: DataFrame, window_days: int = 56, low_km: float = 3.5, high_km: float = 2.0) -> DataFrame:
    """Events whose site had one of its two nearest neighbours upgraded within ``window_days``.

    A neighbour counts within ``low_km`` when the event adds a low band, else within ``high_km``.
    """
    ev = events.select("site_id", "event_week", "bands", site_key("site_id").alias("site"))
    low = F.arrays_overlap("bands", F.array(*[F.lit(b) for b in LOW_BANDS]))
    cand = ev.join(near.select(F.col("site_id").alias("site"), "neighbour", "km"), on="site")
    cand = cand.filter(F.when(low, F.col("km") < low_km).otherwise(F.col("km") < high_km))
    other = events.select(site_key("site_id").alias("neighbour"), F.col("event_week").alias("neighbour_week"))
    out = cand.join(other, on="neighbour").filter(
        F.abs(F.datediff("neighbour_week", "event_week")) <= window_days
    )
    return out.select("site_id", "event_week", "neighbour", "neighbour_week").distinct()
