"""Expose the event log as a SQL view for ad hoc queries."""

from pyspark.sql import DataFrame, SparkSession

from footfall.catalog import job
from footfall.plans.cleaning import label_direct_visits
from footfall.schema import DIRECT_CHANNEL
from footfall.sources.tables import Days, read_weblog

VIEW_NAME = "labelled_weblog"

EVENTS_BY_CHANNEL_AND_TYPE = f"""
SELECT utm_medium, event_type, count(*) AS events, count(DISTINCT ip) AS ips,
       min(occurred_at) AS first_at, max(occurred_at) AS last_at
FROM {VIEW_NAME}
GROUP BY utm_medium, event_type"""


def publish_view(events: DataFrame, name: str = VIEW_NAME) -> None:
    """Register all events as a temporary view, with bots included and direct visits labelled."""
    label_direct_visits(events).createOrReplaceTempView(name)


@job
def weblog_sql_view(
    spark: SparkSession,
    data_dir: str,
    question: str = EVENTS_BY_CHANNEL_AND_TYPE,
    name: str = VIEW_NAME,
    days: Days = None,
) -> DataFrame:
    """Run an ad hoc SQL query against a view of the whole log with direct visits labelled.

    The view includes bots and rows with null timestamps. The default query counts events and distinct IP
    addresses per channel and event type, with the first and last timestamp of each.
    """
    publish_view(read_weblog(spark, data_dir, days), name)
    return spark.sql(question)


WEBLOG_SQL_VIEW_SQL = f"""
WITH {VIEW_NAME} AS (SELECT * REPLACE (coalesce(utm_medium, '{DIRECT_CHANNEL}') AS utm_medium) FROM weblog)
{EVENTS_BY_CHANNEL_AND_TYPE}"""
