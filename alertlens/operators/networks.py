"""How domains and tickets hang together: shared addresses, shared alerts, similar names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import variant_string
from alertlens.operators.ranking import running_sums
from alertlens.session import materialize


def address_neighbours(items: DataFrame, labelled: DataFrame, tickets: DataFrame) -> DataFrame:
    """For each address that a domain had before its first alert, the other domains there by then, and those ticketed by then.

    Nothing known only after the first alert counts. Arrivals, tickets and first
    alerts of an address are put in order of time and summed up, so an address with
    very many domains costs no more than its rows.
    """
    address = variant_string(F.col("attributes"), "$.ip_address")
    arrived = (
        items.where((F.col("relation") == "resolutions") & F.col("clock").isNotNull())
        .select("name", address.alias("ip_address"), "clock").where("ip_address is not null")
        .groupBy("name", "ip_address").agg(F.min("clock").alias("arrived_at"))
    )
    first_ticket = tickets.groupBy("name").agg(F.min("date").alias("ticketed_at"))
    known = arrived.join(first_ticket, "name", "left").join(labelled.select("name", "alert_first_date"), "name", "left")
    both = F.when(F.col("ticketed_at").isNotNull(), F.greatest("arrived_at", "ticketed_at"))
    event = lambda at, kind, here, ticketed: F.struct(at.alias("at"), F.lit(kind).alias("kind"), F.lit(here).alias("here"), F.lit(ticketed).alias("ticketed"))
    asks = F.when(F.col("arrived_at") < F.col("alert_first_date"), F.col("alert_first_date"))
    # Questions come before arrivals of the same time: only what is strictly earlier counts.
    events = known.select("*", F.explode(F.array(event(asks, 0, 0, 0), event(F.col("arrived_at"), 1, 1, 0), event(both, 1, 0, 1))).alias("e"))
    events = events.select("name", "ip_address", "arrived_at", both.alias("ticketed_here"), "e.*").where("at is not null")
    summed = running_sums(events, ["at", "kind", "name"], ["here", "ticketed"], keys=["ip_address"])
    itself = F.coalesce(F.col("ticketed_here") < F.col("at"), F.lit(False)).cast("int")
    return summed.where("kind = 0").select(
        "name", "ip_address", "arrived_at", (F.col("cum_here") - 1).cast("bigint").alias("n_neighbours"), (F.col("cum_ticketed") - itself).cast("bigint").alias("n_ticketed")
    )


def connected(links: DataFrame) -> DataFrame:
    """Groups of ids that share keys, directly or through others: ``id, group``, the group's smallest id.

    ``links`` has ``id`` and ``key``. In each turn, every group joins the smallest
    group that it shares a key with, and chains of such moves are followed to their
    end. The number of groups at least halves in each turn, however long the chains.
    """
    links = materialize(links.select("id", "key").distinct(), "links")
    groups = links.select("id").distinct().withColumn("group", F.col("id"))
    while True:
        placed = links.join(groups, "id").select("group", "key").distinct()
        least = placed.groupBy("key").agg(F.min("group").alias("to"))
        moves = materialize(placed.join(least, "key").groupBy("group").agg(F.min("to").alias("to")), "moves")
        if moves.where(F.col("group") != F.col("to")).isEmpty():
            return groups
        while True:
            ends = moves.select(F.col("group").alias("to"), F.col("to").alias("end"))
            further = materialize(moves.join(ends, "to").select("group", F.col("end").alias("to"), (F.col("end") != F.col("to")).alias("moved")), "moves")
            moves = further.drop("moved")
            if further.where("moved").isEmpty():
                break
        groups = materialize(groups.join(moves, "group").select("id", F.col("to").alias("group")), "groups")


def ticket_cases(tickets: DataFrame) -> DataFrame:
    """Group tickets that list the same alerts, directly or through other tickets, into cases."""
    listed = tickets.select("id", F.explode("shas").alias("key"))
    cases = tickets.join(connected(listed), "id", "left").select("id", "date", "severity", F.coalesce("group", "id").alias("case_id"))
    about = cases.groupBy("case_id").agg(
        F.count("*").alias("n_tickets"), F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count_distinct("severity").alias("n_severities")
    )
    alerts = listed.join(cases.select("id", "case_id"), "id").groupBy("case_id").agg(F.count_distinct("key").alias("n_alerts"))
    return cases.select("id", "case_id").join(about, "case_id").join(alerts, "case_id", "left").select(
        "id", "case_id", "n_tickets", F.coalesce("n_alerts", F.lit(0)).cast("bigint").alias("n_alerts"), "first_date", "last_date", "n_severities"
    )


def _is_swap(a: Column, b: Column) -> Column:
    """Whether exchanging two neighbouring characters of ``a`` gives ``b``."""
    part = lambda start, n: F.substring(a, start, n)
    swapped = lambda i: F.concat(part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.length(a)))
    return (F.length(a) > 1) & F.exists(F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1))), lambda i: swapped(i) == b)


def similar_labels(labels: DataFrame) -> DataFrame:
    """Pairs of distinct labels (``label, other, edits``) that are equal or one typing error apart.

    Two such labels have a form in common if each may lose one character. Few
    distinct labels can share a form, so the join on forms has no hot keys.
    """
    label = F.col("label")
    without = F.transform(F.sequence(F.lit(1), F.greatest(F.length(label), F.lit(1))), lambda i: F.concat(F.substring(label, F.lit(1), i - 1), F.substring(label, i + 1, F.length(label))))
    forms = labels.distinct().select("label", F.explode(F.array_distinct(F.concat(F.array(label), without))).alias("form"))
    pairs = forms.join(forms.withColumnRenamed("label", "other"), "form").select("label", "other").distinct()
    distance = F.levenshtein("label", "other")
    one = (distance == 1) | ((distance == 2) & _is_swap(label, F.col("other")))
    return pairs.withColumn("edits", F.when(distance == 0, 0).when(one, 1)).where("edits is not null")


def lookalike_domains(domains: DataFrame) -> DataFrame:
    """Alerted domains whose label equals, or nearly equals, that of a better ranked domain.

    ``domains`` has ``domain, alerted, rank``; without a rank, any ranked domain is better.
    """
    named = domains.withColumn("label", F.substring_index("domain", ".", 1))
    ranked = named.where("rank is not null").select(F.col("domain").alias("imitates"), F.col("rank").alias("_rank"), F.col("label").alias("other"))
    found = named.where("alerted").join(similar_labels(named.select("label")), "label").join(ranked, "other")
    better = F.col("rank").isNull() | (F.col("_rank") < F.col("rank"))
    return found.where(better & (F.col("domain") != F.col("imitates"))).select("domain", "imitates", F.col("edits").cast("int"), F.col("_rank").alias("rank"))
