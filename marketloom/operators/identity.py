"""Entity resolution for tickers that belong to the same company."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from marketloom.operators.graph import connected_components
from marketloom.operators.joins import skew_aware_join
from marketloom.runtime import materialize


def identity_groups(registrations_df: DataFrame) -> DataFrame:
    """Group tickers connected by shared registrations, and label each group with its most recently seen ticker."""
    recency_key = struct("fetched_at", "payload_id", "ticker")
    last_seen_df = materialize(
        registrations_df.groupBy("ticker", "registration").agg(
            F.max(recency_key).alias("last_seen")
        )
    )

    # Linking each ticker to its registration's minimum ticker connects them all with just one edge per ticker.
    registered_df = last_seen_df.filter(col("registration").isNotNull())
    min_tickers_df = registered_df.groupBy("registration").agg(
        F.min("ticker").alias("least")
    )
    components_df = connected_components(
        skew_aware_join(registered_df, min_tickers_df, ["registration"]).select(
            "ticker", "least"
        )
    )

    tickers_df = last_seen_df.groupBy("ticker").agg(
        F.max("last_seen").alias("last_seen")
    )
    members_df = tickers_df.join(components_df, col("ticker") == col("node"), "left")
    members_df = members_df.withColumn("group_ticker", coalesce("root", "ticker"))
    groups_df = members_df.groupBy("group_ticker").agg(
        F.max("last_seen")["ticker"].alias("current_ticker"),
        count("*").alias("group_size"),
    )
    joined_df = skew_aware_join(members_df, groups_df, ["group_ticker"])
    return joined_df.select("ticker", "group_ticker", "current_ticker", "group_size")
