import random
import re

from pyspark.sql import functions as F

from alertlens.llm.personal_data import personal_data

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def strict(text):
    out = []
    for rank, (kind, pattern) in enumerate(PATTERNS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                "card": 12 <= len(digits) <= 19 and luhn(digits),
                "phone": 9 <= len(digits) <= 15,
            }[kind]
            if good:
                out.append((m.start(), rank, m.end(), kind))
    return [(s, e, k) for s, _, e, k in sorted(out)]


def test_strict_spans_match_plain_patterns(spark):
    """Addresses and numbers here are made up for the test."""
    rnd = random.Random(1)
    pieces = ["a@b.c", "a@b", "x.y@mail.example.com", "@", ".", "..", " ", "-", "é", "😀", "1.2.3.4", "1.2.3.4.5", "256.1.1.1", "0255.0.0.1", "4111 1111 1111 1111",
              "4111-1111-1111-1112", "+1 (555) 555-0100", "+1", "(", ")", "7", "99999999999999999999", "\n", "word", "_", "%", "+"]
    texts = ["".join(rnd.choice(pieces) for _ in range(rnd.randrange(25))) for _ in range(600)]
    texts += [None, "", "1 " * 30000, "a" * 50000, "x@" + "a." * 20000 + "b", "a@b.c " * 300, "a@b.c é 1.2.3.4 " * 15000]
    df = spark.createDataFrame([(i, t, "k", "s") for i, t in enumerate(texts)], "doc_id long, text string, kind string, spans string")
    found = {r.doc_id: [(s.start, s.end, s.kind) for s in r.spans if s.base] for r in personal_data(df).collect()}
    assert found == {i: strict(t) for i, t in enumerate(texts)}


def test_votes_add_disguised_data_and_leave_other_numbers(spark):
    """Addresses and numbers here are made up for the test."""
    texts = [f"please contact user{i}@mail.example.com today" for i in range(60)] + [f"call +1 (555) 555-01{i:02}" for i in range(60)]
    texts += [f"order number 1234 5678 9012 {1000 + i} shipped" for i in range(60)]
    hidden = ["contact jane [at] mail [dot] example [dot] com now", "call (555) 555-0142 today"]
    df = spark.createDataFrame(list(enumerate(texts + hidden)), "doc_id long, text string")
    added = {r.doc_id: r.text for r in personal_data(df).select("doc_id", F.explode("spans").alias("s")).where("not s.base").select("doc_id", "s.text").collect()}
    assert added == {180: "jane [at] mail [dot] example [dot] com", 181: "(555) 555-0142"}


def test_nothing_to_find(spark):
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    assert personal_data(spark.createDataFrame([(1, "plain"), (None, None)], "doc_id long, text string")).where("size(spans) > 0").count() == 0
