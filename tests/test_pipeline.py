from pyspark.sql import functions as F

from alertlens.operators import domains as dom
from alertlens.plans import inputs, jobs


def test_domain_chain_laws(spark, small):
    da = inputs.domain_alerts(spark, small)
    names = dom.domain_names(da)
    lists = dom.domain_ticket_lists(inputs.domain_tickets(spark, small))
    assert names.join(lists, "name", "left").count() == names.count()
    lab = inputs.labelled(spark, small)
    assert lab.count() == names.count()
    bad = lab.where((F.col("ticket_label") == 1) != (F.col("n_tickets") > 0)).count()
    assert bad == 0
    t1 = jobs.build_domain_table(spark, small)
    t2 = jobs.build_domain_table(spark, small)
    assert t1.exceptAll(t2).count() == 0 and t2.exceptAll(t1).count() == 0
    assert t1.where(F.col("host_class") == "ip").count() == 0


def test_timeline_positions_are_dense(spark, small):
    tl = jobs.alert_timeline(spark, small)
    per = tl.groupBy("domain").agg(F.count(F.lit(1)).alias("n"), F.max("position").alias("m"), F.min("position").alias("lo"))
    assert per.where((F.col("n") != F.col("m")) | (F.col("lo") != 1)).count() == 0


def test_incremental_load_equals_full_load(spark, small):
    inc = jobs.incremental_alert_load(spark, small).drop("slice_month")
    full = jobs.load_alert_exports(spark, small).select("sha", "date", "dst", "hosts_array", "indexed_at")
    assert inc.exceptAll(full).count() == 0 and full.exceptAll(inc).count() == 0
