"""Host screening and public-suffix splitting of domain names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertlens.functions.expressions import host_class


def screen_hosts(names: DataFrame) -> DataFrame:
    """Class of each distinct name: 'ip', 'valid' or 'invalid'."""
    return names.select("name").distinct().select("name", host_class(F.col("name")).alias("host_class"))


def _rule_table(rules: DataFrame, include_private: bool) -> DataFrame:
    """Rules keyed by the lower-case text a candidate suffix must equal.

    Plain rules match a candidate of the same labels; wildcard rules ('*.x')
    match the key '*.' + the candidate without its first label; exception
    rules ('!x') match x and leave a suffix one label shorter.
    """
    r = rules if include_private else rules.where(F.col("section") == "ICANN")
    rule = F.lower(F.col("rule"))
    is_exc = rule.startswith("!")
    return r.select(
        F.when(is_exc, F.ltrim(rule, F.lit("!"))).otherwise(rule).alias("key"),
        is_exc.alias("is_exception"),
    ).distinct()


def split_domain_parts(names: DataFrame, rules: DataFrame, include_private: bool = False) -> DataFrame:
    """Split each name into subdomain, registrable domain and public suffix.

    Every name expands to its label suffixes (one row per label), each with a
    plain key and a wildcard key; an equi join against the rule table finds
    the matching rules and one aggregate per name picks the prevailing one.
    """
    labels = F.split(F.lower(F.col("name")), r"\.", -1)
    base = names.select("name").distinct().select("name", labels.alias("_labels"), F.size(labels).alias("_n"))
    cands = base.select(
        "name", "_labels", "_n", F.explode(F.sequence(F.lit(1), F.col("_n"))).alias("_len")
    )
    plain = F.array_join(F.slice("_labels", F.col("_n") - F.col("_len") + 1, F.col("_len")), ".")
    wild = F.when(
        F.col("_len") >= 2,
        F.concat(F.lit("*."), F.array_join(F.slice("_labels", F.col("_n") - F.col("_len") + 2, F.col("_len") - 1), ".")),
    )
    keyed = cands.select(
        "name", "_len", F.explode(F.array(plain, wild)).alias("key")
    ).where(F.col("key").isNotNull())
    hits = keyed.join(_rule_table(rules, include_private), "key", "inner")
    best = hits.groupBy("name").agg(
        F.max(F.when(F.col("is_exception"), F.col("_len") - 1)).alias("_exc"),
        F.max(F.when(~F.col("is_exception"), F.col("_len"))).alias("_rule"),
    )
    parts = base.join(best, "name", "left").withColumn(
        "_suffix_len", F.coalesce(F.col("_exc"), F.col("_rule"))
    )
    orig = F.split(F.col("name"), r"\.", -1)
    n, k = F.col("_n"), F.col("_suffix_len")
    tld = F.when(k.isNull() | (k == 0), F.lit("")).otherwise(F.array_join(F.slice(orig, n - k + 1, k), "."))
    matched_domain = F.when(
        n > k, F.array_join(F.slice(orig, n - k, k + 1), ".")
    ).otherwise(F.lit(""))
    matched_sub = F.when(n > k + 1, F.array_join(F.slice(orig, 1, n - k - 1), ".")).otherwise(F.lit(""))
    no_rule_domain = F.element_at(orig, -1)
    no_rule_sub = F.when(n > 1, F.array_join(F.slice(orig, 1, n - 1), ".")).otherwise(F.lit(""))
    has_rule = k.isNotNull() & (k > 0)
    return parts.select(
        "name",
        F.when(has_rule, matched_sub).otherwise(no_rule_sub).alias("subdomain"),
        F.when(has_rule, matched_domain).otherwise(no_rule_domain).alias("domain"),
        tld.alias("tld"),
    )
