"""Dashboard queries over the result tables: available dates, KPIs and chart series.

Given the ``folder`` of a result store, the jobs read the results published there by the refresh; otherwise
they read the history tables. Sort ties are broken by insertion order.
"""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    desc,
    explode,
    format_number,
    lit,
    map_from_entries,
    max_by,
    nullif,
    posexplode,
    sequence,
    sort_array,
    struct,
    try_element_at,
    when,
)

from footfall.catalog import job
from footfall.functions.clock import parse_date
from footfall.functions.numbers import rounded_quotient, total
from footfall.operators.frames import union_by_name
from footfall.operators.ordered import ordered_groups, row_number
from footfall.operators.ranking import top_per_group
from footfall.plans.daily import rounded_quotient_sql
from footfall.plans.refresh import DEFAULT_DAY
from footfall.schema import DIRECT_CHANNEL
from footfall.sources.result_store import (
    CHANNEL_TABLE,
    CLICK_TABLE,
    HOUR_TABLE,
    RESULT_TABLES,
    open_results,
)
from footfall.sources.tables import Days
from footfall.workspace import new_scratch_path, run_concurrently, snapshot

# Chart labels: the hour suffix ("o'clock") and the short name of the direct channel.
HOUR_SUFFIX = "시"
SHORT_DIRECT_CHANNEL = "직접"

# Maps each dashboard section to its source table.
SECTIONS = {"aggregation": CHANNEL_TABLE, "traffic": HOUR_TABLE, "clicks": CLICK_TABLE}

# Maps column names to exported JSON field names.
_JSON_NAMES = {
    "agg_date": "aggDate",
    "utm_medium": "utmMedium",
    "agg_hour": "hour",
    "target_id": "targetId",
    "total_count": "totalCount",
    "purchase_count": "purchaseCount",
    "conversion_rate": "conversionRate",
    "total_amount": "totalAmount",
    "avg_amount": "avgAmount",
    "avg_duration_seconds": "avgDurationSeconds",
    "bounce_count": "bounceCount",
    "click_count": "clickCount",
}


def _channel_label(fallback: str) -> Column:
    return coalesce(nullif("utm_medium", lit("")), lit(fallback))


def list_latest_dates(channels: DataFrame, count: int = 30) -> DataFrame:
    """Return the latest ``count`` dates with channel results as strings, numbered in descending date order."""
    latest_dates = (
        channels.select("agg_date").distinct().orderBy(desc("agg_date")).limit(count)
    )
    indexed_dates = latest_dates.select(
        posexplode(sort_array(collect_list("agg_date"), asc=False))
    )
    return indexed_dates.select(
        (col("pos") + 1).alias("position"), col("col").cast("string").alias("date_text")
    )


def build_daily_bundle(
    channels: DataFrame, hours: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Union one day's rows from the three result tables and number them within each section.

    Channels keep insertion order, traffic is ordered by hour, and clicks by descending count.
    """
    combined = union_by_name(
        channels.withColumns({"section": lit("aggregation"), "sort_key": lit(0)}),
        hours.withColumns({"section": lit("traffic"), "sort_key": col("agg_hour")}),
        clicks.withColumns(
            {"section": lit("clicks"), "sort_key": bitwise_not("click_count")}
        ),
    )
    sections = ordered_groups(snapshot(combined), ["section"], ["sort_key", "row_id"])
    return (
        sections.add(position=row_number())
        .rows()
        .select("section", "position", *_JSON_NAMES)
    )


def export_bundle(bundle: DataFrame, folder: str) -> None:
    """Write each section as sorted JSON Lines to a new ``aggregation``, ``traffic`` or ``clicks`` directory."""

    def export_section(section: str) -> None:
        rows = (
            bundle.where(col("section") == section)
            .orderBy("position")
            .select(*SECTIONS[section].figures.names)
        )
        rows.withColumnsRenamed(_JSON_NAMES).write.json(
            f"{folder}/{section}", ignoreNullFields=False
        )

    run_concurrently(
        bundle.sparkSession, (partial(export_section, section) for section in SECTIONS)
    )


def compute_kpis(channels: DataFrame) -> DataFrame:
    """Compute daily KPIs. The conversion rate is the unweighted mean of the per-channel rates."""
    rate_hundredths = total((col("conversion_rate") * 100).cast("bigint"))
    return channels.groupBy("agg_date").agg(
        total("total_count").alias("total_events"),
        total("purchase_count").alias("purchases"),
        total("total_amount").alias("total_amount"),
        rounded_quotient(rate_hundredths, F.count("*") * 100, 5).alias(
            "mean_conversion_rate"
        ),
    )


def format_kpis(kpis: DataFrame) -> DataFrame:
    """Add a formatted display column for each KPI."""
    return kpis.withColumns(
        {
            "events_text": format_number("total_events", 0),
            "purchases_text": format_number("purchases", 0),
            "amount_text": format_number("total_amount", 0),
            "rate_text": concat(col("mean_conversion_rate").cast("string"), lit("%")),
        }
    )


def fill_missing_hours(hours: DataFrame) -> DataFrame:
    """Return all 24 hours of each stored day, filling gaps with 0 and keeping the latest row for duplicate hours."""
    latest = hours.groupBy("agg_date", "agg_hour").agg(
        max_by("total_count", "row_id").alias("total_count")
    )
    valid_hour_entry = when(
        col("agg_hour").between(0, 23), struct("agg_hour", "total_count")
    )
    return (
        latest.groupBy("agg_date")
        .agg(map_from_entries(collect_list(valid_hour_entry)).alias("counts"))
        .withColumn("agg_hour", explode(sequence(lit(0), lit(23))))
        .select(
            "agg_date",
            "agg_hour",
            concat(col("agg_hour").cast("string"), lit(HOUR_SUFFIX)).alias("label"),
            coalesce(try_element_at("counts", "agg_hour"), lit(0)).alias("total_count"),
        )
    )


def build_channel_series(channels: DataFrame) -> DataFrame:
    """Build the labelled series for the four channel bar charts, numbered in insertion order."""
    numbered = (
        ordered_groups(channels, ["agg_date"], ["row_id"])
        .add(position=row_number())
        .rows()
    )
    return numbered.select(
        "agg_date",
        "utm_medium",
        col("position").cast("int"),
        _channel_label(DIRECT_CHANNEL).alias("label"),
        "total_count",
        coalesce(col("conversion_rate").cast("double"), lit(0.0)).alias(
            "conversion_rate"
        ),
        "total_amount",
        "avg_duration_seconds",
    )


def build_top_clicks_series(clicks: DataFrame, count: int = 10) -> DataFrame:
    """Return each day's top ``count`` rows by click count, labelled "channel / element"."""
    label = concat_ws(
        " / ", _channel_label(SHORT_DIRECT_CHANNEL), coalesce("target_id", lit("null"))
    )
    top_clicks = top_per_group(
        clicks, ["agg_date"], [desc("click_count"), "row_id"], count
    )
    return top_clicks.select(
        "agg_date", "position", label.alias("label"), "click_count"
    )


@job
def dashboard_dates(
    spark: SparkSession, data_dir: str, count: int = 30, folder: str | None = None
) -> DataFrame:
    """List the latest dates with channel results for the dashboard's date picker.

    Dates are yyyy-MM-dd strings, and ``position`` 1 is the most recent.
    """
    return list_latest_dates(
        open_results(spark, data_dir, folder).read(CHANNEL_TABLE), count
    )


@job
def dashboard_bundle(
    spark: SparkSession,
    data_dir: str,
    day: date | str = DEFAULT_DAY,
    folder: str | None = None,
    export_to: str | None = None,
) -> DataFrame:
    """Export one day's dashboard data as three sorted JSON Lines datasets.

    The dataset names match the ``section`` values in the returned rows: "aggregation" (channels, in insertion
    order), "traffic" (by hour) and "clicks" (by descending count). If ``day`` is a string, it must be a valid
    date in yyyy-MM-dd format.
    """
    day = parse_date(day) if isinstance(day, str) else day
    results = open_results(spark, data_dir, folder)
    bundle = snapshot(
        build_daily_bundle(*(results.read(table, [day]) for table in RESULT_TABLES))
    ).frame
    export_bundle(bundle, export_to or new_scratch_path(spark, "dashboard"))
    return bundle


@job
def dashboard_kpis(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: Days = None
) -> DataFrame:
    """Compute the dashboard's KPI tiles for every stored day, as numbers and formatted strings.

    The KPIs are events, purchases, revenue and the unweighted mean of the per-channel conversion rates.
    A null rate counts as 0.
    """
    return format_kpis(
        compute_kpis(open_results(spark, data_dir, folder).read(CHANNEL_TABLE, days))
    )


@job
def dashboard_hour_series(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: Days = None
) -> DataFrame:
    """Build the traffic chart series: 24 labelled hours per stored day, with missing hours filled with 0.

    If overlapping runs wrote duplicate rows for an hour, the latest row is used.
    """
    return fill_missing_hours(
        open_results(spark, data_dir, folder).read(HOUR_TABLE, days)
    )


@job
def dashboard_channel_series(
    spark: SparkSession, data_dir: str, folder: str | None = None, days: Days = None
) -> DataFrame:
    """Build the series for the four channel charts: events, conversion rate, revenue and dwell time.

    Each stored row becomes one labelled bar, and ``position`` follows insertion order within a day. An empty
    channel is labelled as direct, and a null rate defaults to 0.
    """
    return build_channel_series(
        open_results(spark, data_dir, folder).read(CHANNEL_TABLE, days)
    )


@job
def dashboard_top_clicks(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    folder: str | None = None,
    days: Days = None,
) -> DataFrame:
    """Build the click chart series: each stored day's top rows by click count, labelled "channel / element".

    Ties are broken by insertion order.
    """
    return build_top_clicks_series(
        open_results(spark, data_dir, folder).read(CLICK_TABLE, days), count
    )


def kpis_sql(channel_table: str) -> str:
    """Build SQL that computes daily KPIs from ``channel_table``."""
    mean_rate = rounded_quotient_sql(
        "coalesce(sum(conversion_rate * 100), 0)", "(100 * count(*))", 5
    )
    return f"""
SELECT agg_date, sum(total_count)::BIGINT AS total_events, sum(purchase_count)::BIGINT AS purchases,
       sum(total_amount)::BIGINT AS total_amount, {mean_rate} AS mean_conversion_rate
FROM {channel_table} GROUP BY 1"""


DASHBOARD_DATES_SQL = """
SELECT row_number() OVER (ORDER BY agg_date DESC)::INT AS position, strftime(agg_date, '%Y-%m-%d') AS date_text
FROM (SELECT DISTINCT agg_date FROM channel_history) QUALIFY position <= 30"""

DASHBOARD_BUNDLE_SQL = f"""
SELECT section, row_number() OVER (PARTITION BY section ORDER BY agg_hour, click_count DESC, row_id) AS position,
       {", ".join(_JSON_NAMES)}
FROM (SELECT 'aggregation' AS section, * FROM channel_history
      UNION ALL BY NAME SELECT 'traffic' AS section, * FROM hour_history
      UNION ALL BY NAME SELECT 'clicks' AS section, * FROM click_history)
WHERE agg_date = DATE '2025-06-27'"""

DASHBOARD_KPIS_SQL = f"""
SELECT *, format('{{:,}}', total_events) AS events_text, format('{{:,}}', purchases) AS purchases_text,
       format('{{:,}}', total_amount) AS amount_text, mean_conversion_rate::VARCHAR || '%' AS rate_text
FROM ({kpis_sql("channel_history")})"""

DASHBOARD_HOUR_SERIES_SQL = f"""
SELECT d.agg_date, n::INT AS agg_hour, n || '{HOUR_SUFFIX}' AS label,
       coalesce((SELECT arg_max(h.total_count, row_id) FROM hour_history h
                 WHERE h.agg_date = d.agg_date AND h.agg_hour = n), 0) AS total_count
FROM (SELECT agg_date, unnest(range(24)) AS n FROM (SELECT DISTINCT agg_date FROM hour_history)) d"""

DASHBOARD_CHANNEL_SERIES_SQL = f"""
SELECT agg_date, utm_medium, row_number() OVER (PARTITION BY agg_date ORDER BY row_id)::INT AS position,
       if(utm_medium = '', '{DIRECT_CHANNEL}', utm_medium) AS label, total_count,
       coalesce(conversion_rate, 0)::DOUBLE AS conversion_rate, total_amount, avg_duration_seconds
FROM channel_history"""

DASHBOARD_TOP_CLICKS_SQL = f"""
SELECT agg_date, row_number() OVER (PARTITION BY agg_date ORDER BY click_count DESC, row_id)::INT AS position,
       coalesce(nullif(utm_medium, ''), '{SHORT_DIRECT_CHANNEL}') || ' / ' || coalesce(target_id, 'null') AS label,
       click_count
FROM click_history QUALIFY position <= 10"""
