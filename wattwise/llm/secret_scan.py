"""Secrets in texts: known shapes, and strings that look random rather than named.

Two character Markov models, one of random strings and one of ordinary identifiers, give each long
string a log-likelihood ratio.  The samples they learn from are labelled by the known shapes.
Everything runs in Spark's own expressions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from wattwise.llm.text import ids_and_texts

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
SHAPES = {"assign": ASSIGN, "access": r"AKIA[A-Z0-9]{16,}", "hex": r"[0-9a-f]{24,}"}
MIN_ASSIGNED = 6
LONG_STRING = r"[A-Za-z0-9+/_=-]{16,}"
CODES = 128


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratio (random against ordinary) of each pair of successive ASCII characters."""

    ratios: tuple[float, ...]

    def score(self, text: Column) -> Column:
        ratios = F.split(F.lit(",".join(f"{r:.4f}" for r in self.ratios)), ",").cast("array<double>")
        codes = F.transform(F.split(text, ""), F.ascii)
        return F.aggregate(F.zip_with(F.slice(codes, F.lit(1), F.size(codes) - 1), F.slice(codes, F.lit(2), F.size(codes)),
                                      lambda a, b: F.get(ratios, a * CODES + b)),
                           F.lit(0.0), lambda total, r: total + F.coalesce(r, F.lit(0.0)))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Leftmost matches that don't overlap, as ``start, kind, end, found`` in code points."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
    start = F.struct(F.lit(0).alias("at"), F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int,found:string>>)").alias("spans"))

    def step(held: Column, pair: Column) -> Column:
        begin = held["at"] + F.length(pair["between"])
        end = begin + F.length(pair["found"])
        return F.struct(end.alias("at"), F.concat(held["spans"], F.array(F.struct(
            begin.alias("start"), F.lit(KINDS.index(kind)).alias("kind"), end.alias("end"), pair["found"].alias("found")))).alias("spans"))

    return F.aggregate(F.arrays_zip(between.alias("between"), found.alias("found")), start, step, lambda held: held["spans"])


def _known_shapes(rows: DataFrame) -> DataFrame:
    """``rows`` with ``base``, the spans of known shapes by start and kind."""
    for kind, pattern in SHAPES.items():
        rows = rows.withColumn(kind, F.when(F.regexp_like("text", F.lit(pattern)), _matches(F.col("text"), pattern, kind)))
    assigned = F.filter("assign", lambda s: F.length(F.regexp_extract(s["found"], ASSIGN, 2)) >= MIN_ASSIGNED)
    none = F.expr("CAST(array() AS array<struct<start:int,kind:int,end:int,found:string>>)")
    return rows.withColumn("base", F.array_sort(F.concat(*[F.coalesce(c, none) for c in (assigned, F.col("access"), F.col("hex"))]))).drop(*SHAPES)


def train_randomness(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample: int = 20_000) -> RandomnessModel:
    """Fit both character models to about ``sample`` documents.

    Values of the known shapes are the random strings; other strings of eight characters or more
    are the ordinary ones.
    """
    share = min(1.0, sample / max(1, docs.count()))
    rows = _known_shapes(ids_and_texts(docs, id_col, text_col).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(1_000_000 * share)))
    value = lambda s: F.when(s["kind"] == 0, F.regexp_extract(s["found"], ASSIGN, 2)).otherwise(s["found"])
    secret = F.transform("base", value)
    plain = F.filter(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_=-]{8,}"), F.lit(0)),
                     lambda w: ~F.exists("base", lambda s: F.contains(s["found"], w)))
    strings = rows.select(F.explode(F.concat(F.transform(secret, lambda w: F.struct(F.lit(1).alias("random"), w.alias("word"))),
                                             F.transform(plain, lambda w: F.struct(F.lit(0).alias("random"), w.alias("word"))))).alias("s")).select("s.*")
    codes = strings.distinct().select("random", F.transform(F.split("word", ""), F.ascii).alias("c"))
    pairs = codes.select("random", F.explode(F.zip_with(F.slice("c", F.lit(1), F.size("c") - 1), F.slice("c", F.lit(2), F.size("c")),
                                                        lambda a, b: a * CODES + b)).alias("pair"))
    counts = [[0.0] * CODES**2, [0.0] * CODES**2]
    for random, pair, n in pairs.groupBy("random", "pair").count().collect():
        if pair is not None and pair < CODES**2:
            counts[random][pair] = n
    used = [i for i in range(CODES) if chr(i).isalnum() or chr(i) in "+/_=-"]
    ratios = [0.0] * CODES**2
    for a in used:
        totals = [sum(c[a * CODES + b] for b in used) for c in counts]
        for b in used:
            chance = [(c[a * CODES + b] + 0.5) / (t + 0.5 * len(used)) for c, t in zip(counts, totals)]
            ratios[a * CODES + b] = math.log(chance[1] / chance[0])
    return RandomnessModel(tuple(ratios))


def find_secrets(docs: DataFrame, model: RandomnessModel, id_col: str = "doc_id", text_col: str = "text",
                 min_ratio: float = 12.0) -> DataFrame:
    """Secrets in each whole text.

    Returns ``id, spans``: an array of ``start, kind, end, found`` by start and kind, offsets in code
    points with the end exclusive, ``kind`` an index into ``KINDS``.  Spans of known shapes are always
    there; ``random`` ones are further strings of 16 characters or more whose log-likelihood ratio is at
    least ``min_ratio``.  Null and empty texts have none.
    """
    rows = _known_shapes(ids_and_texts(docs, id_col, text_col))
    odd = F.filter(_matches(F.col("text"), LONG_STRING, "random"),
                   lambda r: (model.score(r["found"]) >= min_ratio)
                   & ~F.exists("base", lambda s: (s["start"] < r["end"]) & (r["start"] < s["end"])))
    return rows.select("id", F.array_sort(F.concat("base", odd)).alias("spans"))
