"""Connected components of IP addresses that share user accounts, used to find a known bot's proxies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, monotonically_increasing_id

from footfall.catalog import job
from footfall.functions.numbers import total
from footfall.operators.components import label_components
from footfall.operators.frames import union_by_name
from footfall.operators.skew import lookup
from footfall.plans.cleaning import DEFAULT_THRESHOLDS, BotThresholds, detect_bots
from footfall.sources.tables import Days, read_weblog
from footfall.workspace import snapshot


def find_connected_ip_components(
    events: DataFrame, limits: BotThresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return each IP address with its component's smallest IP and its IP, user and bot counts."""
    ip_users = snapshot(
        events.where(col("ip").isNotNull()).select("ip", "user_id").distinct()
    ).frame
    ip_nodes = snapshot(
        union_by_name(
            ip_users.select("ip"),
            detect_bots(events, limits).selectExpr("ip", "1 AS bots"),
        )
        .groupBy("ip")
        .agg(F.max("bots").alias("bots"))
        .withColumn("node", monotonically_increasing_id())
    )
    user_nodes = lookup(
        ip_users.where(col("user_id").isNotNull()), ip_nodes, ["ip"]
    ).select("user_id", "node")
    # Linking each of a user's IPs to one anchor node yields the same components as linking every pair.
    anchors = snapshot(user_nodes.groupBy("user_id").agg(F.min("node").alias("home")))
    components = label_components(
        lookup(user_nodes, anchors, ["user_id"]).selectExpr("node AS a", "home AS b")
    )

    user_counts = anchors.frame.groupBy(col("home").alias("node")).agg(
        count("*").alias("users")
    )
    labelled = lookup(
        ip_nodes.frame.join(user_counts, "node", "left"), components, ["node"], "left"
    )
    members = snapshot(labelled.withColumn("component", coalesce("component", "node")))
    component_stats = members.frame.groupBy("component").agg(
        F.min("ip").alias("group_ip"),
        count("*").alias("group_ips"),
        total("users").alias("group_users"),
        total("bots").alias("group_bots"),
    )
    return lookup(members, component_stats, ["component"]).select(
        "ip", "group_ip", "group_ips", "group_users", "group_bots"
    )


@job
def linked_ip_groups(
    spark: SparkSession,
    data_dir: str,
    limits: BotThresholds = DEFAULT_THRESHOLDS,
    days: Days = None,
) -> DataFrame:
    """Group IP addresses that are transitively linked by shared user accounts, to find a bot's other IPs.

    Returns one row per IP address. Each group is identified by its smallest IP and includes its counts of
    IPs, users and IPs ever flagged as bots.
    """
    return find_connected_ip_components(read_weblog(spark, data_dir, days), limits)
