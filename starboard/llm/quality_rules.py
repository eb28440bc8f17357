"""Document quality by weak supervision.

Each rule looks at one property of a text and votes ``1`` (good), ``-1`` (bad)
or ``0`` (abstain).  Expectation-maximisation over the counts of vote patterns
estimates, without labels, how often each rule votes either way on good and on
bad documents; a document is kept when its posterior probability of being good
reaches a threshold.  One strong objection can therefore outweigh several rules
that see nothing wrong, and a rule that is often mistaken counts for little.

Everything runs as DataFrame expressions inside the JVM.  Per text there is one
pass over in-row arrays and no shuffle; the model is fitted on the table of
vote patterns, which has at most ``3 ** len(RULES)`` rows at any input size.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starboard.llm.tables import read_documents, written

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
         "n_marks", "n_capitals"]

# name: (bad when, good when); neither: the rule abstains.
RULES = {
    "symbols": ("n_symbols > 0.1 * n_words", "n_symbols <= 0.02 * n_words"),
    "exclamation": ("n_marks > 0.2 * n_words", "n_marks <= 0.02 * n_words"),
    "capitals": ("n_capitals > 0.4 * word_chars", "n_capitals <= 0.15 * word_chars"),
    "word_length": ("word_chars < 2 * n_words OR word_chars > 15 * n_words",
                    "word_chars BETWEEN 3 * n_words AND 12 * n_words"),
    "repeated_lines": ("n_dup_lines >= 3 AND n_dup_lines > 0.3 * n_lines",
                       "n_dup_lines <= 0.05 * n_lines"),
    "repeated_words": ("n_repeat_words > 0.18 * n_words", "n_repeat_words <= 0.05 * n_words"),
    "length": ("n_words < 10", "n_words >= 40"),
}


def text_stats(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per input row: ``row`` (the input as a struct) and the columns of ``STATS``.

    Words are runs of anything but blanks; a null text has none.  ``n_repeat_words``
    counts the words lying in a five-word window that occurs twice or more in
    the text, the first occurrence included.  Windows are compared by 64-bit
    hash within one text.
    """
    rows = docs.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    rows = rows.select(
        "row", "t", F.regexp_extract_all("t", F.lit(WORD), F.lit(0)).alias("words"),
        F.filter(F.split("t", "\n"), lambda line: line.rlike(WORD)).alias("lines"))
    rows = rows.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("t", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("t", F.lit("!")).cast("long").alias("n_marks"),
        F.regexp_count("t", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    window = ", ".join(f"hashes[i + {k}]" for k in range(WINDOW))
    rows = rows.withColumn("windows", F.expr(
        f"IF(size(hashes) < {WINDOW}, array(), "
        f"transform(sequence(0, size(hashes) - {WINDOW}), i -> xxhash64({window})))"))
    # Only texts with a repeated window pay for sorting their windows.
    rows = rows.withColumn("ordered", F.expr(
        "IF(size(array_distinct(windows)) < size(windows), "
        "sort_array(transform(windows, (h, i) -> struct(h, i))), NULL)"))
    rows = rows.withColumn("places", F.expr(
        "sort_array(transform(filter(ordered, (x, k) -> "
        "(k > 0 AND ordered[greatest(k - 1, 0)].h = x.h) OR "
        "(k < size(ordered) - 1 AND ordered[least(k + 1, size(ordered) - 1)].h = x.h)), "
        "x -> x.i))"))
    covered = (f"aggregate(transform(places, (p, k) -> IF(k = size(places) - 1, {WINDOW}, "
               f"least({WINDOW}, places[least(k + 1, size(places) - 1)] - p))), 0L, "
               "(total, x) -> total + x)")
    rows = rows.withColumn("n_repeat_words", F.coalesce(F.expr(covered), F.lit(0)).cast("long"))
    return rows.select("row", *STATS)


def base_failed() -> Column:
    """Too short to judge, or more than a fifth of the words repeated."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def votes() -> list[Column]:
    """One column ``vote_<rule>`` per rule, over the columns of ``STATS``."""
    return [F.expr(f"CASE WHEN {bad} THEN -1 WHEN {good} THEN 1 ELSE 0 END").alias(f"vote_{name}")
            for name, (bad, good) in RULES.items()]


@dataclass
class RuleModel:
    """What the rules' votes say about a document, as log odds of being good.

    ``prior`` holds before any vote; ``weights`` has three entries per rule, in
    the order of ``RULES``: what a vote of -1, 0 or 1 adds.  They are the logs of
    how much likelier a good document is than a bad one to get that vote.
    """

    prior: float
    weights: list[float]

    def posterior(self) -> Column:
        """Probability that a document is good, over its ``vote_`` columns."""
        weights = ", ".join(f"{w!r}D" for w in self.weights)
        parts = " + ".join(f"element_at(array({weights}), {3 * k + 2} + vote_{name})"
                           for k, name in enumerate(RULES))
        return F.expr(f"1D / (1D + exp(-({self.prior!r}D + {parts})))")


# A rule objects to at most this share of good documents.  Without such a bound the two kinds
# of document have no names: a common fault would pass for one more way of being good.
MAX_FALSE_ALARMS = 0.002

# Before any evidence: most documents are good, and one objection outweighs all approval.
START = "struct(2.2D AS prior, flatten(array_repeat(array(-6D, 0D, 0.2D), {rules})) AS weights)"

# Expectation: how much of each vote pattern is good.  ``seen`` lists the patterns; ``v`` has,
# for each rule, the index of its vote's weight.
EXPECT = """transform(seen, p -> struct(p.v AS v, p.n AS n, p.n / (1D + exp(-(model.prior +
    aggregate(p.v, 0D, (s, k) -> s + model.weights[k])))) AS good))"""

# Good and bad documents in all, and for each weight those that gave that vote.
TALLY = """transform(array({expect}), e -> struct(
    aggregate(e, 1D, (s, p) -> s + p.good) AS good,
    aggregate(e, 1D, (s, p) -> s + p.n - p.good) AS bad,
    transform(sequence(0, 3 * {rules} - 1), k -> struct(
        aggregate(e, 1D, (s, p) -> s + IF(array_contains(p.v, k), p.good, 0D)) AS good,
        aggregate(e, 1D, (s, p) -> s + IF(array_contains(p.v, k), p.n - p.good, 0D)) AS bad
    )) AS votes))[0]"""

# Each rule's share of objections among its votes on good and on bad documents.
RATES = """transform(array({tally}), t -> struct(t.good / t.bad AS odds,
    transform(sequence(0, {rules} - 1), r -> struct(
        least({max_false}D, t.votes[3 * r].good / (t.votes[3 * r].good + t.votes[3 * r + 2].good))
            AS good,
        least(0.98D, greatest(0.02D,
            t.votes[3 * r].bad / (t.votes[3 * r].bad + t.votes[3 * r + 2].bad))) AS bad
    )) AS rates))[0]"""

# Maximisation: the weights of the three votes follow from those rates; abstaining says nothing.
MAXIMISE = """transform(array({rates}), m -> struct(ln(m.odds) AS prior, flatten(transform(m.rates,
    r -> array(ln(r.good / r.bad), 0D, ln((1D - r.good) / (1D - r.bad))))) AS weights))[0]"""


def fit_rules(stats: DataFrame, iterations: int = 25) -> RuleModel:
    """Estimate what each rule's votes are worth from rows with the columns of ``STATS``.

    One job: it counts the vote patterns, at most ``3 ** len(RULES)`` of them,
    and iterates over those counts in SQL.  An empty table gives a usable model.
    """
    names = [f"vote_{name}" for name in RULES]
    places = [F.col(name) + (3 * k + 1) for k, name in enumerate(names)]
    patterns = stats.select(*votes()).groupBy(*names).agg(F.count("*").cast("double").alias("n"))
    seen = patterns.agg(F.collect_list(F.struct(F.array(*places).alias("v"), "n")).alias("seen"))
    tally = TALLY.format(expect=EXPECT, rules=len(RULES))
    step = MAXIMISE.format(rates=RATES.format(tally=tally, rules=len(RULES),
                                              max_false=MAX_FALSE_ALARMS))
    fitted = seen.select(F.expr(
        f"aggregate(sequence(1, {iterations}), {START.format(rules=len(RULES))}, "
        f"(model, i) -> {step})").alias("model")).first().model
    return RuleModel(fitted.prior, list(fitted.weights))


def judge(stats: DataFrame, model: RuleModel, threshold: float = 0.5) -> DataFrame:
    """Add ``base_failed``, ``p_good`` (the posterior) and ``kept`` to rows with ``STATS``."""
    judged = stats.select("*", *votes())
    judged = judged.select(*stats.columns, base_failed().alias("base_failed"),
                           model.posterior().alias("p_good"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("p_good") >= threshold))


def quality_filter(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged.

    The measured rows are written once; fitting and filtering both read them, so
    no text is measured twice or shuffled, and rows need no key.
    """
    stats = written(spark, text_stats(docs), "measured_texts")
    return judge(stats, fit_rules(stats)).where("kept").select("row.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics, posterior quality and verdict of every document."""
    stats = text_stats(read_documents(spark, data_dir).select("doc_id", "text"))
    stats = written(spark, stats.select("row.doc_id", *STATS), "text_stats")
    model = fit_rules(stats)
    return judge(stats, model)
