"""Personal data and credentials in texts.

Regular expressions propose spans.  A check confirms those that have one: Luhn's sum for
cards, the remainder by 97 for bank accounts, the range of an address's parts.  What is
left gets a score, which words close by raise; a kind that is common in harmless text only
counts with such a word.

Everything runs as DataFrame expressions inside the JVM, one pass per kind and no shuffle.
Patterns are possessive and start only where a run of their characters starts, so that
the time grows with the length of a text and not with its square.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_documents

THRESHOLD = 0.5
# What a context word adds to a score, and how many characters before a span it may stand in.
CONTEXT_SCORE = 0.3
CONTEXT_CHARS = 40

ADDRESS = "[A-Za-z0-9._%+-]"
# One part of an address: at most 255, with any zeros before it.
PART = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})"


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits ends in the right check digit."""
    def part(i: Column) -> Column:
        digit = F.substring(number, -i, F.lit(1)).cast("int") * F.when(i % 2 == 0, 2).otherwise(1)
        return F.when(digit > 9, digit - 9).otherwise(digit)

    places = F.sequence(F.lit(1), F.length(number))
    return F.aggregate(places, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international bank account number has the right check digits."""
    turned = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))

    def step(rest: Column, i: Column) -> Column:
        char = F.substring(turned, i, F.lit(1))
        digit = char.try_cast("int")
        # A letter counts as the number 10 to 35.
        return F.when(digit.isNotNull(), rest * 10 + digit).otherwise(
            rest * 100 + F.ascii(char) - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(turned)), F.lit(0), step) == 1


@dataclass(frozen=True)
class Kind:
    """One kind of span: where it may be, what confirms it and what it is worth.

    ``only_if`` is a text without which the pattern needs no search; ``context`` matches
    words before a span that raise its score.
    """

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    score: float
    context: str
    only_if: str = "[0-9]"


def run_of(characters: str) -> str:
    """Where a run of ``characters`` starts, or goes on after a match of the same kind."""
    return rf"(?:(?<!{characters})|\G)"


KINDS = [
    Kind("email", run_of(ADDRESS) + ADDRESS + r"++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         lambda x: F.lit(True), 0.9, r"(?i)mail|contact", "@"),
    Kind("ip", run_of("[0-9]") + r"[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda x: x.rlike(rf"^{PART}(?:\.{PART}){{3}}$"), 0.6, r"(?i)\bip\b|host|server|login"),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         lambda x: F.length(digits(x)).between(14, 19) & passes_luhn(digits(x)),
         0.7, r"(?i)card|visa|credit|pay"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         lambda x: F.length(digits(x)).between(10, 15), 0.6, r"(?i)phone|tel|call|fax|mobile", r"\+[0-9]"),
    Kind("iban", r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
         lambda x: passes_mod97(F.replace(x, F.lit(" "), F.lit(""))), 0.6,
         r"(?i)iban|account|konto|compte|cuenta", "[A-Z]{2}[0-9]{2}"),
    Kind("ssn", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
         lambda x: F.lit(True), 0.3, r"(?i)\bssn\b|social security", "[0-9]-[0-9]{2}-[0-9]"),
    Kind("secret", r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{20,}+",
         lambda x: x.rlike("[0-9]") & x.rlike("[A-Za-z]"), 0.3,
         r"(?i)(?:token|secret|passw(?:or)?d|key)[\x22'\x20:=]{1,6}$", "(?i)token|secret|passw|key"),
]
# The first four count whatever stands around them.
PLAIN = [kind.name for kind in KINDS[:4]]

# Sums over long arrays go by blocks, so that no item adds up all those before it.
BLOCK = 1024
SUM = "0L, (total, x) -> total + x)"
STARTS = f"""transform(steps, (step, i) ->
    aggregate(slice(blocks, 1, CAST(i DIV {BLOCK} AS INT)), {SUM} +
    aggregate(slice(steps, CAST(i - i % {BLOCK} + 1 AS INT), CAST(i % {BLOCK} AS INT)), {SUM})"""
BLOCKS = f"""transform(sequence(0, CAST(size(steps) DIV {BLOCK} AS INT)), b ->
    aggregate(slice(steps, b * {BLOCK} + 1, {BLOCK}), {SUM})"""


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: an array of ``start, kind, end, name, score`` in order of start and kind.

    Places count characters (code points) from 0, the end is exclusive.  ``kind`` is the
    place in ``KINDS``.  Spans of one kind do not overlap; those of different kinds may.  A
    null text has none.
    """
    names = [c for c in docs.columns if c != "spans"]
    rows = docs.select(F.struct(*names).alias("row"), F.coalesce(text, F.lit("")).alias("t"),
                       F.array().cast("array<struct<start:long,kind:int,end:long,name:string,score:double>>")
                       .alias("spans"))
    for number, kind in enumerate(KINDS):
        found = F.when(F.col("t").rlike(kind.only_if),
                       F.regexp_extract_all("t", F.lit(kind.pattern), F.lit(0)))
        rows = rows.withColumn("found", found)
        # What lies between the matches tells where they are.
        rows = rows.withColumn("gaps", F.when(F.size("found") > 0, F.split("t", kind.pattern, -1)))
        rows = rows.withColumn("steps", F.when(F.col("gaps").isNotNull(), F.transform(
            "found", lambda x, i: (F.length(F.get("gaps", i)) + F.length(x)).cast("long"))))
        rows = rows.withColumn("blocks", F.expr(BLOCKS)).withColumn("starts", F.expr(STARTS))

        def span(x: Column, i: Column) -> Column:
            gap = F.get("gaps", i)
            start = F.get("starts", i) + F.length(gap)
            near = F.right(gap, F.lit(CONTEXT_CHARS)).rlike(kind.context)
            score = F.lit(kind.score) + F.when(near, CONTEXT_SCORE).otherwise(0.0)
            return F.when(kind.valid(x), F.struct(
                start.alias("start"), F.lit(number).alias("kind"), (start + F.length(x)).alias("end"),
                F.lit(kind.name).alias("name"), score.alias("score")))

        spans = F.filter(F.transform("found", span), lambda s: s["score"] >= THRESHOLD)
        rows = rows.select("row", "t", F.when(F.col("gaps").isNotNull(), F.concat("spans", spans))
                           .otherwise(F.col("spans")).alias("spans"))
    return rows.select("row.*", F.sort_array("spans").alias("spans"))


def named(name: str) -> Callable[[Column], Column]:
    return lambda span: span["name"] == name


def listed(spans: Column) -> Column:
    """Spans as ``name:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["name"], s["start"], s["end"])), ",")


def document_private_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """What personal data every document holds, and where."""
    found = find_spans(read_documents(spark, data_dir).select("doc_id", "text"))
    counts = [F.size(F.filter("spans", named(name))).cast("long").alias(f"n_{name}") for name in PLAIN]
    plain = F.filter("spans", lambda s: s["kind"] < len(PLAIN))
    return found.select("doc_id", *counts, F.sha2(listed(plain), 256).alias("base_sha256"),
                        listed(F.col("spans")).alias("spans"))
