"""alertlens: domain-alert triage on Spark.

Loads landed alert, incident, blocklist and reputation exports, joins them
into a labelled per-domain history, builds point-in-time features, trains a
boosted-tree classifier, and produces verdicts, explanations, analyst
evidence tables and data-quality reports, in batch and on live streams.

Every job is a DataFrame plan; nothing row-level is collected on the driver.
"""

__all__ = ["session"]
