"""Quality rules for documents, kept as a ledger of failures.

Every rule is evaluated once per document.  The ledger holds what was measured and one bit for each
rule that failed, a few numbers in place of the text.  Policies are sets of rules under a version;
they, and what each rule of them costs, are worked out from the ledger alone.  Everything runs in
Spark's own expressions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, functions as F

from wattwise.llm.text import ids_and_texts

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
# Words in the windows whose repeats count, and a pattern that finds the window at each word.
WINDOW = 3
WINDOWS = r"(?=([^ ]+(?: [^ ]+){%d}))[^ ]+" % (WINDOW - 1)

# Each rule's failure in terms of the measurements.  A rule's place is its bit, so new ones go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "symbols": "100 * n_symbols > 10 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
}


@dataclass(frozen=True)
class Policy:
    """A version of the rules that reject a document."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return sum(1 << list(RULES).index(rule) for rule in self.rules)


BASE = Policy("base", ("few_words", "repeated_phrases"))
STRICT = Policy("strict", tuple(RULES))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, even where ``use`` reads it for every element of an array."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeated_words(windows: Column) -> Column:
    """How many words lie in one of ``windows`` that occurs at least twice.

    Most texts repeat none, which a set of the windows tells quickly.  For the others, sorting puts equal
    windows side by side, and those with an equal neighbour are repeats.
    """
    def repeats(ordered: Column) -> Column:
        same = lambda i, j: F.get(ordered, i)["words"].eqNullSafe(F.get(ordered, j)["words"])
        return F.filter(ordered, lambda w, i: same(i, i - 1) | same(i, i + 1))

    placed = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("words"), i.alias("at"))))
    starts = F.sort_array(F.transform(_once(placed, repeats), lambda w: w["at"]))
    covered = F.aggregate(starts, F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")), lambda held, at: F.struct(
        (at + WINDOW).alias("end"), (held["words"] + at + WINDOW - F.greatest(held["end"], at)).alias("words")), lambda held: held["words"])
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), 0).otherwise(covered)


def rule_ledger(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Measurements and failed rules of each document.

    Returns ``id``, the measurements ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_lines`` (lines with a word), ``n_dup_lines`` (of these, equal to an earlier one) and ``n_repeat_words``
    (words in three-word windows found at least twice in the text), and ``failed`` with a bit for each of
    ``RULES``.  Null and empty texts measure 0 everywhere.  Repeated rows have a row each, an empty table none.
    """
    text = F.col("text")
    rows = ids_and_texts(docs, id_col, text_col)
    # Words joined by one space each; word and window counts follow from it without a list of words.
    plain = rows.select("id", "text", F.trim(F.regexp_replace(text, SPACE, " ")).alias("plain"))
    measured = plain.select(
        "id", F.length("plain").alias("length"), F.length(F.replace("plain", F.lit(" "), F.lit(""))).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: F.regexp_like(line, F.lit(r"[^\x20\x09-\x0D]"))).alias("lines"),
        F.regexp_extract_all("plain", F.lit(WINDOWS), F.lit(1)).alias("windows"),
    ).select(
        "id", F.when(F.col("length") > 0, F.col("length") - F.col("word_chars") + 1).otherwise(0).alias("n_words"), "word_chars", "n_symbols",
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).alias("n_dup_lines"),
        _repeated_words(F.col("windows")).alias("n_repeat_words"))
    measured = measured.select("id", *[F.col(c).cast("long") for c in measured.columns[1:]])
    return measured.withColumn("failed", reduce(add, [F.when(F.expr(failure), 1 << bit).otherwise(0) for bit, failure in enumerate(RULES.values())]).cast("long"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row fails no rule of ``policy``."""
    return F.col("failed").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policies: list[Policy]) -> DataFrame:
    """What each policy keeps, and what it would keep without one of its rules.

    Returns ``version, rule, n_documents, n_kept, n_gained``; ``rule`` is null for the policy as it stands
    and ``n_gained`` counts the documents that only ``rule`` rejects.  Documents are first counted by their
    failure bits, so that the policies meet a few rows however long the ledger is.  An empty ledger gives no rows.
    """
    cases = F.array(*[F.struct(F.lit(p.version).alias("version"), F.lit(rule).cast("string").alias("rule"), F.lit(p.mask).alias("mask"),
                               F.lit(p.mask & ~Policy("", (rule,) if rule else ()).mask).alias("left"))
                      for p in policies for rule in (None, *p.rules)])
    counts = ledger.groupBy("failed").count().select("failed", "count", F.inline(cases))
    kept = lambda mask: F.sum(F.when(F.col("failed").bitwiseAND(F.col(mask)) == 0, F.col("count")).otherwise(0))
    return counts.groupBy("version", "rule").agg(
        F.sum("count").alias("n_documents"), kept("left").alias("n_kept"), (kept("left") - kept("mask")).alias("n_gained"))
