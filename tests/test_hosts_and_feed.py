from pyspark.sql import functions as F

from alertlens.functions.expressions import is_json_array, is_json_object
from alertlens.operators.hosts import screen_hosts, split_domain_parts
from alertlens.sources.blocklist import parse_descriptions
from alertlens.sources.reputation import sanitize_json_keys
import json


def test_screen_hosts(spark):
    names = ["999.1.1.1", "a_b.com", "nodot", "a b.com", "a.com\n", "A.B.COM", "1.2.3"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r["name"]: r["host_class"] for r in screen_hosts(df).collect()}
    assert got == {
        "999.1.1.1": "ip", "a_b.com": "valid", "nodot": "invalid", "a b.com": "invalid",
        "a.com\n": "invalid", "A.B.COM": "valid", "1.2.3": "valid",
    }


RULES = [
    ("com", "ICANN"), ("uk", "ICANN"), ("co.uk", "ICANN"), ("zz", "ICANN"), ("*.zz", "ICANN"),
    ("!metro.zz", "ICANN"), ("pages.io", "PRIVATE"), ("io", "ICANN"),
]


def _split(spark, names, private=False):
    rules = spark.createDataFrame(RULES, "rule string, section string")
    df = spark.createDataFrame([(n,) for n in names], "name string")
    return {r["name"]: (r["subdomain"], r["domain"], r["tld"]) for r in split_domain_parts(df, rules, private).collect()}


def test_split_domain_parts(spark):
    got = _split(spark, ["a.b.shop.co.uk", "localhost", "x.metro.zz", "a.city.zz", "A.Shop.CO.UK", "co.uk", "x.pages.io"])
    assert got["a.b.shop.co.uk"] == ("a.b", "shop.co.uk", "co.uk")
    assert got["localhost"] == ("", "localhost", "")
    assert got["x.metro.zz"] == ("x", "metro.zz", "zz")
    assert got["a.city.zz"] == ("", "a.city.zz", "city.zz")
    assert got["A.Shop.CO.UK"] == ("A", "Shop.CO.UK", "CO.UK")
    assert got["co.uk"] == ("", "", "co.uk")
    assert got["x.pages.io"] == ("x", "pages.io", "io")
    assert _split(spark, ["x.pages.io"], private=True)["x.pages.io"] == ("", "x.pages.io", "pages.io")


def test_descriptions(spark):
    # Made-up feed rows.
    feed = spark.createDataFrame(
        [("DOMAINNAME", "a.org", "Event Published: 2020-05-01<br>Link: http://x.org<br>Link: later<br>nocolon")] * 2,
        "identifier_type string, identifier string, description string",
    )
    got = {r["key"]: r["value"] for r in parse_descriptions(feed).collect()}
    assert got == {"Event Published": "2020-05-01", "Link": "later"}


def test_sanitize_keys(spark):
    # Made-up reply bodies in the shapes the key cleaner must handle.
    bodies = [
        '{"clean": {"com.example.a": {}, "org.x.y": {}}}',
        '{"$key..": 1}',
        '{"ok": {"bad[0]": "v.a.l"}}',
        '{"a,b": [{"c.d": 1}, {"e$": [1, 2]}]}',
        '{"é.ü": {"ключ.x": "ünï.cödé"}}',
        '{"a.b": 1, "a_b": 2}',
        "<html>oops</html>",
    ]
    df = spark.createDataFrame([("n", str(i), None, b) for i, b in enumerate(bodies)], "name string, endpoint string, fetched_at timestamp, body string")
    rows = {r["endpoint"]: r for r in sanitize_json_keys(df).collect()}
    assert json.loads(rows["0"]["clean_body"]) == {"clean": {"com_example_a": {}, "org_x_y": {}}}
    assert json.loads(rows["1"]["clean_body"]) == {"_key__": 1}
    assert json.loads(rows["2"]["clean_body"]) == {"ok": {"bad_0_": "v.a.l"}}
    assert json.loads(rows["3"]["clean_body"]) == {"a_b": [{"c_d": 1}, {"e_": [1, 2]}]}
    assert json.loads(rows["4"]["clean_body"]) == {"é_ü": {"ключ_x": "ünï.cödé"}}
    assert rows["5"]["collision"] is True and rows["5"]["clean_body"] is None
    assert rows["6"]["valid_json"] is False and rows["6"]["collision"] is False
    again = df.sparkSession.createDataFrame(
        [("n", k, None, r["clean_body"]) for k, r in rows.items() if r["clean_body"]],
        "name string, endpoint string, fetched_at timestamp, body string",
    )
    for r in sanitize_json_keys(again).collect():
        assert json.loads(r["clean_body"]) == json.loads(rows[r["endpoint"]]["clean_body"])


def test_each_text_is_cleaned_once(spark):
    df = spark.createDataFrame([("n", None, None, '{"a.b": 1}')], "name string, endpoint string, fetched_at timestamp, body string")
    plan = sanitize_json_keys(df)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_extract_all") == 1


def test_json_objects_and_arrays(spark):
    texts = {None: (False, False), "{}": (True, False), '{"a": [1]}': (True, False), "[]": (False, True), '[1, {"a": 2}]': (False, True), "null": (False, False), '"{}"': (False, False), "1": (False, False)}
    v = F.try_parse_json("t")
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", is_json_object(v), is_json_array(v)).collect()
    assert {r[0]: (r[1], r[2]) for r in rows} == texts
