"""Find personal data by letting several weak labelers vote on candidate spans.

Strict patterns give the base spans, which always count. Looser patterns give
further candidates: addresses written to evade crawlers, national phone numbers,
grouped card numbers, long network addresses. On every candidate, strict or loose,
five labelers vote: the strict pattern, a checksum or gazetteer, words that
announce such data, words that announce other numbers, and the span's edges.
Expectation maximisation estimates how reliable each labeler is from their
agreement alone. Its verdicts train a logistic span classifier, which decides on
the loose candidates.

Everything runs as DataFrame expressions; only counts of vote patterns, of which
there is a fixed number, are ever looked at outside.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from alertlens.session import materialize

KINDS = ("email", "ip", "card", "phone")

# Possessive groups and the look-behinds change no match: they keep long runs of
# digits or letters from being tried again at each of their characters.
_LOCAL = r"A-Za-z0-9._%+-"
STRICT = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?<![0-9])[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT = r"\x20?[\[({<]\x20?(?:at|AT)\x20?[\])}>]\x20?|\x20(?:at|AT)\x20"
_DOT = r"\x20?[\[({<]\x20?(?:dot|DOT)\x20?[\])}>]\x20?|\x20(?:dot|DOT)\x20"
LOOSE = {
    "email": rf"(?<![{_LOCAL}])[{_LOCAL}]{{1,64}}+(?:{_AT}|@)[A-Za-z0-9-]{{1,63}}+(?:(?:{_DOT}|\.)[A-Za-z0-9-]{{1,63}}+){{1,5}}+",
    "ip": r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])",
    "card": r"(?<![0-9.-])[0-9]{4}(?:[\x20.-]?[0-9]{4}){2}[\x20.-]?[0-9]{3,4}(?![0-9])",
    "phone": r"(?<![0-9.+(-])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
}
#: What must be in a text for a loose pattern to be worth trying.
_HINT = {"email": r"(?i)[\x20\[({<]at[\x20\])}>]", "ip": r"[0-9A-Fa-f]:[0-9A-Fa-f]{1,4}:", "card": r"[0-9]{4}", "phone": r"[0-9]{3}[\x20.-][0-9]{4}"}

_TOP_DOMAINS = "com|org|net|edu|gov|info|biz|io|co|de|fr|es|it|nl|uk|eu|ch|at|be|us|ca|au|example"
_ANNOUNCES = (
    r"(?i)(?:e-?mail|mail|contact|write|reach|kontakt|correo|courriel|phone|tel|call|mobile|cell|fax|ruf|telefon|llam|appel"
    r"|card|visa|master|amex|credit|karte|tarjeta|carte|ip|host|server|client|address|from)\w*[\x20:=.#(-]*$"
)
_OTHER_NUMBER = r"(?i)(?:version|v|order|invoice|isbn|serial|sku|build|commit|hash|token|ref|article|part|section|id|no|nr|number)[\x20:=.#\"'(-]*$"
_SPAN = "struct<start: int, end: int, kind: string, text: string, before: string, after: string, base: boolean>"
_VOTES = ("strict", "checked", "announced", "not_other", "edges")


def _running_sums(numbers: Column) -> Column:
    """Inclusive running sums of an array, by adding ever larger shifts of it to itself.

    A sum that grew a list would copy it for each element.
    """
    shifts = F.transform(F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int"))), lambda i: F.pow(F.lit(2), i).cast("int"))
    shifted = lambda sums, by: F.slice(F.concat(F.array_repeat(F.lit(0), by), sums), F.lit(1), F.size(sums))
    return F.aggregate(shifts, numbers, lambda sums, by: F.zip_with(sums, shifted(sums, by), lambda x, y: x + y))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All matches with their places in code points and what stands around them.

    Splitting at the matches gives the gaps between them; places are running
    sums of the lengths of both.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.split(text, pattern, -1)
    parts = F.zip_with(
        F.zip_with(matches, gaps, lambda m, gap: F.struct(m.alias("text"), gap.alias("gap"))),
        F.slice(gaps, 2, 1 << 30),
        lambda x, after: F.struct(x["text"].alias("text"), x["gap"].alias("gap"), F.substring(after, 1, 1).alias("after")),
    )
    parts = F.filter(parts, lambda x: x["text"].isNotNull())

    def span(x: Column, end: Column) -> Column:
        return F.struct(
            (end - F.length(x["text"])).alias("start"), end.alias("end"), F.lit(kind).alias("kind"), x["text"].alias("text"),
            F.substring(x["gap"], -40, 40).alias("before"), x["after"].alias("after"), F.lit(True).alias("base"),
        )

    ends = lambda found: _running_sums(F.transform(found, lambda x: F.length(x["gap"]) + F.length(x["text"])))
    # As the argument of a function, the parts are computed once, not at each use.
    return F.transform(F.array(parts), lambda found: F.zip_with(found, ends(found), span))[0].cast(f"array<{_SPAN}>")


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the digits pass the Luhn checksum."""
    values = F.transform(
        F.filter(F.split(F.reverse(digits), ""), lambda c: c != ""),
        lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(F.element_at(F.array(*[F.lit(x) for x in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)]), c.cast("int") + 1)),
    )
    return F.aggregate(values, F.lit(0), lambda total, x: total + x) % 10 == 0


def _sound(span: Column) -> Column:
    """Whether a strict match holds what its kind demands."""
    text, digits = span["text"], _digits(span["text"])
    size = F.length(digits)
    return (
        F.when(span["kind"] == "ip", F.forall(F.split(text, r"\."), lambda x: F.coalesce(x.try_cast("int") <= 255, F.lit(False))))
        .when(span["kind"] == "card", F.when(size.between(12, 19), _luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", size.between(9, 15))
        .otherwise(True)
    )


def _votes(span: Column) -> list[Column]:
    text, digits = span["text"], _digits(span["text"])
    checked = (
        F.when(span["kind"] == "email", F.lower(text).rlike(rf"(?:\.|dot[\])}}>\x20]+)(?:{_TOP_DOMAINS})$"))
        .when(span["kind"] == "card", F.when(F.length(digits).between(12, 19), _luhn(digits)).otherwise(False))
        .when(span["kind"] == "phone", text.rlike(r"^(?:\+|\(?[2-9][0-9]{2}\)?[\x20.-]?[2-9])"))
        .otherwise(~text.rlike(r"^(?:0|127|255)\.|^[0:]+1?$"))
    )
    edges = (F.coalesce(F.substring(span["before"], -1, 1), F.lit("")).rlike(r"^[^\w]?$")) & F.coalesce(span["after"], F.lit("")).rlike(r"^[^\w]?$")
    return [x.cast("int").alias(name) for name, x in zip(_VOTES, (span["base"], checked, span["before"].rlike(_ANNOUNCES), ~span["before"].rlike(_OTHER_NUMBER), edges))]


def candidate_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, base, loose`` for every row: the strict spans, and further candidates that touch none of them."""
    text = F.coalesce(text_col, F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"))
    none = F.array().cast(f"array<{_SPAN}>")
    when = {"email": F.contains("text", F.lit("@")), "phone": F.contains("text", F.lit("+"))}
    for kind in KINDS:
        found = F.when(when.get(kind, F.col("text").rlike("[0-9]")) & F.col("text").rlike(STRICT[kind]), _matches(F.col("text"), STRICT[kind], kind))
        loose = F.when(F.col("text").rlike(_HINT[kind]) & F.col("text").rlike(LOOSE[kind]), _matches(F.col("text"), LOOSE[kind], kind))
        rows = rows.withColumns({f"strict_{kind}": F.coalesce(found, none), f"loose_{kind}": F.coalesce(loose, none)})
    base = F.filter(F.concat(*[F.col(f"strict_{k}") for k in KINDS]), _sound)
    rows = rows.select("doc_id", base.alias("base"), F.concat(*[F.col(f"loose_{k}") for k in KINDS]).alias("loose"))
    apart = lambda x: ~F.exists("base", lambda b: (b["start"] < x["end"]) & (x["start"] < b["end"]))
    return rows.withColumn("loose", F.transform(F.filter("loose", apart), lambda x: x.withField("base", F.lit(False))))


def labeler_verdicts(patterns: DataFrame, rounds: int = 15) -> DataFrame:
    """Add ``truth``, the chance that candidates with these votes are personal data, by expectation maximisation.

    ``patterns`` has one row for each combination of kind and votes, with their
    number ``n``. Labelers are taken to err independently of each other.
    """
    truth = sum(F.col(v) for v in _VOTES) / len(_VOTES)
    for _ in range(rounds):
        weighted = patterns.withColumn("truth", truth)
        sums = weighted.agg(
            F.sum("n").alias("all"), F.sum(F.col("n") * F.col("truth")).alias("true"), *[F.sum(F.col("n") * F.col(v)).alias(v) for v in _VOTES],
            *[F.sum(F.col("n") * F.col("truth") * F.col(v)).alias(f"true_{v}") for v in _VOTES],
        ).first()
        true, false = sums["true"], sums["all"] - sums["true"]
        odds = F.log(F.lit((true + 1) / (false + 1)))
        for v in _VOTES:
            hit, slip = (sums[f"true_{v}"] + 1) / (true + 2), (sums[v] - sums[f"true_{v}"] + 1) / (false + 2)
            odds = odds + F.when(F.col(v) == 1, F.log(F.lit(hit / slip))).otherwise(F.log(F.lit((1 - hit) / (1 - slip))))
        truth = 1 / (1 + F.exp(-odds))
    return patterns.withColumn("truth", truth)


def _features(span: Column, votes: list[Column]) -> list[Column]:
    shape = [span["kind"] == k for k in KINDS] + [F.length(span["text"]) > n for n in (12, 16, 24)]
    return votes + [x.cast("int").alias(f"shape{i}") for i, x in enumerate(shape)]


def personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Return ``doc_id, spans`` for every row; a span has ``start, end, kind, text, base``.

    Places count code points from 0, ``end`` excluded, and spans are ordered by
    start and then kind. ``base`` marks those of the strict patterns. A null or
    empty text has no spans. Rows that repeat an id are searched one by one.
    Other columns aren't read.
    """
    found = materialize(candidate_spans(docs, id_col, text_col), "spans")
    spans = found.select(F.explode(F.concat("base", "loose")).alias("span"))
    columns = _features(F.col("span"), _votes(F.col("span")))
    names = [*_VOTES, *[f"shape{i}" for i in range(len(columns) - len(_VOTES))]]
    patterns = materialize(spans.select(*columns).groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), "votes")
    keep = F.lit(False)
    if not patterns.isEmpty():
        judged = labeler_verdicts(patterns)
        labels = F.explode(F.array(F.struct(F.lit(1.0).alias("label"), F.col("truth").alias("share")), F.struct(F.lit(0.0).alias("label"), (1 - F.col("truth")).alias("share"))))
        examples = judged.select("n", labels.alias("x"), array_to_vector(F.array(*[F.col(c).cast("double") for c in names])).alias("features"))
        examples = examples.select("features", "x.label", (F.col("n") * F.col("x.share")).alias("weight"))
        model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=50).fit(examples)
        weights = [float(c) for c in model.coefficients]
        score = lambda x: sum((c * F.lit(k) for c, k in zip(_features(x, _votes(x)), weights)), F.lit(float(model.intercept)))
        keep = lambda x: score(x) > 0
    loose = F.filter("loose", keep) if callable(keep) else F.filter("loose", lambda x: F.lit(False))
    order = F.array(*[F.lit(k) for k in KINDS])
    ordered = F.array_sort(F.transform(F.concat("base", loose), lambda x: F.struct(x["start"].alias("start"), F.array_position(order, x["kind"]).alias("rank"), x["end"].alias("end"), x.alias("span"))))
    return found.select("doc_id", F.transform(ordered, lambda x: x["span"].dropFields("before", "after")).alias("spans"))
