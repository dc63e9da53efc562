"""Finds and redacts personal data, with built-in Spark expressions only.

Four kinds have strict formats and are always redacted: e-mail and IP addresses, card and
phone numbers. For the rest, wide patterns propose candidates, and boosted trees judge each
one by its format and by the words before it. The trees are trained on made-up examples,
calibrated per kind on others, and compiled into a column expression, so all texts are judged
within the scan's own stage.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.llm.quality_rules import let

BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
# Possessive quantifiers and look-behinds keep the time linear in the text.
BASE_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    # Whole runs of 13 to 19 digits, single spaces or hyphens between them.
    "card": r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
CANDIDATE_PATTERNS = {
    "secret": r"(?<![A-Za-z0-9_+/=-])(?=[A-Za-z_+/=-]*+[0-9])(?=[0-9_+/=-]*+[A-Za-z])[A-Za-z0-9_+/=-]{16,}+",
    "local_phone": r"(?<![0-9+])(?<![0-9][ .()-])\(?[0-9]{3}\)?[ .-]{0,2}[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    "national_id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
SPANS = "array<struct<kind:string,start:int,end:int,value:string,before:string>>"
CONTEXT_CHARS = 24
FEATURES = ("kind_no", "length", "digits", "letters", "variety", "secret_word", "phone_word", "id_word", "assigned")


class SpanModel(NamedTuple):
    """``score(span)`` is the log-odds of personal data; spans of a kind count from its threshold on."""

    score: Callable[[Column], Column]
    thresholds: dict[str, float]


def _matches(text: Column, kind: str, pattern: str) -> Column:
    """Every match with its place in code points, end exclusive."""

    def place(found: Column) -> Column:
        def step(done: Column, i: Column, gaps: Column) -> Column:
            gap, value = F.get(gaps, i), F.get(found, i)
            start = done["at"] + F.length(gap)
            span = F.struct(
                F.lit(kind).alias("kind"), start.alias("start"), (start + F.length(value)).alias("end"),
                value.alias("value"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("before"),
            )
            return F.struct((start + F.length(value)).alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

        def walk(gaps: Column) -> Column:
            nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
            numbers = F.sequence(F.lit(0), F.size(found) - 1)
            return F.aggregate(numbers, nothing, lambda done, i: step(done, i, gaps), lambda done: done["spans"])

        return F.when(F.size(found) == 0, F.array().cast(SPANS)).otherwise(let(F.split(text, pattern, -1), walk))

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    """Doubles every second digit from the right; the digit sum must be a multiple of ten."""
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(F.floor(d.cast("int") * 2 / 10) + d.cast("int") * 2 % 10).cast("int"),
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def base_spans(text: Column) -> Column:
    """Spans of the four strict kinds, by kind and start; matches that fail their check are dropped."""
    found = {kind: _matches(text, kind, pattern) for kind, pattern in BASE_PATTERNS.items()}
    return F.concat(
        found["email"],
        F.filter(found["ip"], lambda s: s["value"].rlike(rf"^{BYTE}(?:\.{BYTE}){{3}}$")),
        F.filter(found["card"], lambda s: _passes_luhn(_digits(s["value"]))),
        F.filter(found["phone"], lambda s: F.length(_digits(s["value"])).between(9, 15)),
    )


def candidate_spans(text: Column) -> Column:
    return F.concat(*(_matches(text, kind, pattern) for kind, pattern in CANDIDATE_PATTERNS.items()))


def _features(span: Column) -> Column:
    value, before = span["value"], F.lower(span["before"])
    length = F.length(value)
    digits, letters = F.length(_digits(value)), F.length(F.regexp_replace(value, "[^A-Za-z]", ""))
    flags = {
        "secret_word": "token|secret|key|passw|credential|auth", "phone_word": "phone|tel|call|mobile|fax|dial",
        "id_word": "ssn|social|national id|insurance|tax", "assigned": "[=:] ?[\"']?$",
    }
    numbers = {
        "kind_no": F.array_position(F.array(*map(F.lit, CANDIDATE_PATTERNS)), span["kind"]), "length": length,
        "digits": digits / length, "letters": letters / length,
        "variety": F.size(F.array_distinct(F.split(F.lower(value), ""))) / length,
    } | {name: before.rlike(words).cast("int") for name, words in flags.items()}
    return F.struct(*(numbers[name].cast("double").alias(name) for name in FEATURES))


def _examples(spark: SparkSession, rows: int) -> DataFrame:
    """Made-up lines with one candidate each, and whether it is personal data."""

    def number(width: int, salt: str) -> Column:
        return F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**width)).cast("string"), width, "0")

    def pick(salt: str, *words: str) -> Column:
        return F.get(F.array(*map(F.lit, words)), F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(len(words))).cast("int"))

    hexed = F.sha1(F.col("id").cast("string"))
    hexed = F.when(F.col("id") % 3 == 0, F.upper(hexed)).otherwise(hexed)
    mark = pick("mark", " = \"", "=", ": ", " = '")
    private = [
        F.concat(pick("w", "token", "api_key", "secret", "TOKEN", "password", "auth"), mark, hexed),
        F.concat(pick("w", "token", "access key", "secret"), mark, F.substring(hexed, 1, 24)),
        F.concat(pick("w", "call ", "phone: ", "tel. ", "my mobile "), F.lit("("), number(3, "a"), F.lit(") "), number(3, "b"), F.lit("-"), number(4, "c")),
        F.concat(pick("w", "fax ", "phone ", "dial "), number(3, "a"), F.lit("-"), number(3, "b"), F.lit("-"), number(4, "c")),
        F.concat(pick("w", "ssn ", "social security no. ", "national id: "), number(3, "a"), F.lit("-"), number(2, "b"), F.lit("-"), number(4, "c")),
    ]
    harmless = [
        F.concat(pick("w", "commit ", "checksum ", "in revision ", "blob "), hexed),
        F.concat(pick("w", "the file ", "see ", "copy of "), pick("v", "backup_", "chapter-overview-", "site-packages/module"), number(4, "a"), F.lit("_full_copy")),
        F.concat(pick("w", "sizes ", "rows ", "between "), number(3, "a"), F.lit(" "), number(3, "b"), F.lit(" "), number(4, "c")),
        F.concat(pick("w", "part ", "model ", "range "), number(3, "a"), F.lit("-"), number(2, "b"), F.lit("-"), number(4, "c")),
        F.concat(pick("w", "value = ", "total: ", "sum = "), number(18, "a")),
    ]
    lines = F.array(*private, *harmless)
    kind = F.pmod(F.xxhash64("id"), F.lit(len(private) + len(harmless))).cast("int")
    made = spark.range(0, rows, 1, 1).select("id", F.get(lines, kind).alias("text"), (kind < len(private)).cast("double").alias("label"))
    spans = made.select("id", "label", F.explode(candidate_spans(F.col("text"))).alias("span"))
    return spans.select("id", "label", "span.kind", _features(F.col("span")).alias("f")).select("id", "label", "kind", "f.*")


def _compiled(node, weight: float, features: Column) -> Column:
    """A regression tree as nested conditions."""
    if node.subtreeDepth() == 0:
        return F.lit(weight * node.prediction())
    split = node.split()
    left, right = (_compiled(child, weight, features) for child in (node.leftChild(), node.rightChild()))
    return F.when(features[FEATURES[split.featureIndex()]] <= split.threshold(), left).otherwise(right)


def fit_spans(spark: SparkSession, rows: int = 4_000, trees: int = 8, precision: float = 0.99) -> SpanModel:
    """Trains on three quarters of ``rows`` examples. On the others, each kind gets the lowest
    threshold from which on at least ``precision`` of its spans are personal data.
    """
    examples = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(_examples(spark, rows)).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=3, seed=1, stepSize=0.3).fit(examples.where("id % 4 != 0"))
    roots = [tree._java_obj.rootNode() for tree in model.trees]

    def score(span: Column) -> Column:
        def total(features: Column) -> Column:
            parts = [_compiled(root, 2 * weight, features) for root, weight in zip(roots, model.treeWeights, strict=True)]
            return sum(parts[1:], parts[0])

        return let(_features(span), total)

    held_out = model.transform(examples.where("id % 4 = 0")).select("kind", "label", "rawPrediction").collect()
    examples.unpersist()
    thresholds = {}
    for kind in CANDIDATE_PATTERNS:
        ranked = sorted(((2 * float(r.rawPrediction[1]), r.label) for r in held_out if r.kind == kind), reverse=True)
        right = 0.0
        for n, (odds, label) in enumerate(ranked, 1):
            right += label
            last = n == len(ranked) or ranked[n][0] < odds
            if last and right >= precision * n:
                thresholds[kind] = odds - 1e-9
    return SpanModel(score, thresholds)


def personal_spans(text: Column, model: SpanModel) -> Column:
    """Struct of ``base`` spans and all spans: the base ones, then those that the model adds."""

    def extend(base: Column) -> Column:
        def accepted(span: Column) -> Column:
            enough = F.lit(False)
            for kind, threshold in model.thresholds.items():
                enough = enough | ((span["kind"] == kind) & (model.score(span) >= threshold))
            return enough & ~F.exists(base, lambda b: (b["start"] < span["end"]) & (span["start"] < b["end"]))

        return F.struct(base.alias("base"), F.concat(base, F.filter(candidate_spans(text), accepted)).alias("all"))

    return let(base_spans(text), extend)


def span_list(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) as ``doc_id``, ``base`` and ``spans``, a row for each row.

    A null or empty text has no spans.
    """
    found = docs.select("doc_id", personal_spans(F.coalesce("text", F.lit("")), model).alias("found"))
    return found.select("doc_id", F.col("found.base").alias("base"), F.col("found.all").alias("spans"))


def redacted(text: Column, model: SpanModel) -> Column:
    """The text with every span replaced by its kind in brackets; a null text stays null."""

    def rebuild(spans: Column) -> Column:
        # Of overlapping spans, the part after the earlier ones is replaced with them.
        def piece(span: Column, i: Column) -> Column:
            done = F.when(i == 0, 0).otherwise(F.get(spans, i - 1)["end"])
            gap = F.substring(text, done + 1, F.greatest(span["start"] - done, F.lit(0)))
            return F.concat(gap, F.lit("["), F.upper(span["kind"]), F.lit("]"))

        rest = F.substring(text, F.element_at(spans, -1)["end"] + 1, F.length(text))
        return F.when(F.size(spans) == 0, text).otherwise(F.concat(F.array_join(F.transform(spans, piece), ""), rest))

    def in_order(found: Column) -> Column:
        places = F.transform(found["all"], lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
        return let(F.array_sort(places), _without_nested)

    def _without_nested(spans: Column) -> Column:
        return F.filter(spans, lambda s, i: (i == 0) | F.coalesce(s["end"] > F.get(spans, i - 1)["end"], F.lit(True)))

    return let(in_order(personal_spans(text, model)), rebuild)
