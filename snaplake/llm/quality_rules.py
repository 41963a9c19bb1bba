"""Quality rules: a table of thresholds compiled into one projection.

Each rule names a ratio of a document and the range it may lie in.  All of
them, and the counts they rest on, become one expression that Spark evaluates
row by row: nothing is shuffled and no user function runs.

Null and empty texts have no words and are rejected.  Repeated rows are judged
alike, each on its own.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snaplake.llm.tables import bind, table, words_of

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that for it was on are as with be by at from this have or an not a he "
    "der die das und ist ein eine zu den von mit im des dem auf nicht es sie als auch sich "
    "le la les de et des un une est que qui dans pour en du au par sur pas avec il "
    "el los las y por con para del se no lo como más su al"
).split()

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
#: Share of a text's words, in percent, that may lie in repeated runs of three words.
MAX_REPEATED_PERCENT = 50


class Rule(NamedTuple):
    """``measure`` must lie between ``least`` and ``most``; None leaves that side open."""

    measure: str
    least: float | None
    most: float | None


RULES = (
    Rule("chars_per_word", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.25),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
)


def _repeated_words(words: Column) -> Column:
    """How many words lie in a run of three words that the text holds twice or more."""
    n = F.size(words)
    runs = F.transform(words, lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)))
    runs = F.slice(runs, 1, F.greatest(n - 2, F.lit(0)))

    def covered(starts: Column) -> Column:
        step = F.transform(starts, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - p, F.lit(3))))
        return F.aggregate(step, F.lit(0), lambda total, x: total + x)

    def repeats(ranked: Column) -> Column:
        def same(e: Column, other: Column) -> Column:
            return F.coalesce(e["run"] == other["run"], F.lit(False))

        twice = F.filter(
            ranked,
            lambda e, i: same(e, F.get(ranked, F.when(i > 0, i - 1))) | same(e, F.get(ranked, i + 1)),
        )
        return bind(F.sort_array(F.transform(twice, lambda e: e["at"])), covered)

    def count(runs: Column) -> Column:
        ranked = F.sort_array(F.transform(runs, lambda r, i: F.struct(r.alias("run"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0)).otherwise(bind(ranked, repeats))

    return bind(runs, count)


def _counts(text: Column) -> Column:
    def of(words: Column) -> Column:
        lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike("[^\\x20\\x09-\\x0D]"))
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.coalesce(F.length(F.translate(text, " \t\n\x0b\f\r", "")), F.lit(0)).cast("long").alias("word_chars"),
            F.coalesce(F.length(text) - F.length(F.translate(text, SYMBOLS, "")), F.lit(0)).cast("long").alias("n_symbols"),
            F.size(F.filter(words, lambda w: w.isin(STOP_WORDS))).cast("long").alias("n_stop_words"),
            bind(lines, lambda ls: F.struct(F.size(ls).alias("all"), F.size(F.array_distinct(ls)).alias("distinct"))).alias("lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    return bind(words_of(text), of)


def judge(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """A struct of a text's counts, ``base_failed`` (too short or too repetitive) and ``kept``."""

    def verdict(c: Column) -> Column:
        n = F.greatest(c["n_words"], F.lit(1))
        measures = {
            "chars_per_word": c["word_chars"] / n,
            "symbols_per_word": c["n_symbols"] / n,
            "stop_word_share": c["n_stop_words"] / n,
            "repeated_line_share": (c["lines"]["all"] - c["lines"]["distinct"]) / F.greatest(c["lines"]["all"], F.lit(1)),
        }
        failed = (c["n_words"] < MIN_WORDS) | (100 * c["n_repeat_words"] > MAX_REPEATED_PERCENT * c["n_words"])
        passed = ~failed
        for rule in rules:
            if rule.least is not None:
                passed = passed & (measures[rule.measure] >= rule.least)
            if rule.most is not None:
                passed = passed & (measures[rule.measure] <= rule.most)
        return F.struct(
            c["n_words"].alias("n_words"),
            c["word_chars"].alias("word_chars"),
            c["n_symbols"].alias("n_symbols"),
            (c["lines"]["all"] - c["lines"]["distinct"]).cast("long").alias("n_dup_lines"),
            c["n_repeat_words"].alias("n_repeat_words"),
            failed.alias("base_failed"),
            passed.alias("kept"),
        )

    return bind(_counts(text), verdict)


def keep_good(docs: DataFrame, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows whose text passes every rule, with all their columns."""
    return docs.where(judge(docs[text], rules)["kept"])


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = table(spark, source_dir, "documents")
    return docs.select("doc_id", judge(docs["text"]).alias("q")).select("doc_id", "q.*")
