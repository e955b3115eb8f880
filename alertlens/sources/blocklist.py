"""Threat-intelligence blocklist feed: description fields and the domain upsert."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The placeholder alert a blocklisted name gets when it never alerted.
PLACEHOLDER_SHA = "badf00d"
PLACEHOLDER_NAME = "PROXY/D CUstom stuff"
PLACEHOLDER_CUSTOMER = "1337"

FEED_KEY = ["identifier_type", "identifier", "description"]


def parse_descriptions(feed: DataFrame) -> DataFrame:
    """Split each description on '<br>' into (key, value) fields.

    The key is the text before the first colon (untrimmed), the value the
    trimmed text after the last colon; a later repeat of a key wins. Identical
    feed rows give one set of rows.
    """
    rows = feed.select(*FEED_KEY).distinct()
    pieces = rows.select(*FEED_KEY, F.posexplode(F.split("description", "<br>", -1)).alias("pos", "piece"))
    fields = pieces.where(F.instr("piece", ":") > 0).select(
        *FEED_KEY,
        "pos",
        F.substring_index("piece", ":", 1).alias("key"),
        F.trim(F.substring_index("piece", ":", -1), F.lit(" ")).alias("value"),
    )
    return fields.groupBy(*FEED_KEY, "key").agg(F.max_by("value", "pos").alias("value"))


def feed_dates(feed: DataFrame, kinds: tuple[str, ...] = ("DOMAINNAME",)) -> DataFrame:
    """Feed rows of these kinds with their 'Event Published' date; unreadable dates give NULL."""
    feed = feed.where(F.col("identifier_type").isin(*kinds))
    fields = parse_descriptions(feed)
    published = fields.where(F.col("key") == "Event Published").select(
        *FEED_KEY, F.to_timestamp(F.try_to_date("value", "yyyy-MM-dd")).alias("published")
    )
    rows = feed.select(*FEED_KEY).distinct()
    return rows.join(published, FEED_KEY, "left")


def blocklist_quarantine(feed: DataFrame) -> DataFrame:
    """Domain-name feed rows without a readable published date."""
    return feed_dates(feed).where(F.col("published").isNull()).select(*FEED_KEY)


def blocklist_names(feed: DataFrame) -> DataFrame:
    """One row per blocklisted name with its earliest published date."""
    return (
        feed_dates(feed)
        .where(F.col("published").isNotNull())
        .groupBy(F.col("identifier").alias("name"))
        .agg(F.min("published").alias("ioc_first_date"))
    )


def placeholder_alert(date_col) -> F.Column:
    return F.struct(
        F.lit(PLACEHOLDER_SHA).alias("sha"),
        date_col.alias("date"),
        F.lit(PLACEHOLDER_NAME).alias("name"),
        F.lit(PLACEHOLDER_CUSTOMER).alias("customer"),
    )


def load_blocklist(feed: DataFrame, domain_alerts_df: DataFrame) -> DataFrame:
    """Which blocklisted names are new, and each name's alert count after the load."""
    names = blocklist_names(feed)
    counts = domain_alerts_df.groupBy("name").agg(F.count(F.lit(1)).alias("_n"))
    return names.join(counts, "name", "left").select(
        "name",
        "ioc_first_date",
        F.col("_n").isNull().alias("inserted"),
        F.coalesce(F.col("_n"), F.lit(1)).cast("bigint").alias("n_alerts"),
    )

