"""Quality rules whose cutoffs come with a limit on the good documents they lose.

Fixed base rules remove very short and very repetitive texts.  Further rules
compare a ratio of the text with a cutoff.  One part of the labelled documents
proposes cutoffs and ranks the rules by what they catch; the rest, the holdout,
decides per stratum how many of the rules may act: the rules are added one by
one while an exact binomial test shows that all of them together reject at most
``max_false_rejection`` of the good documents.  Each stratum's sequence stops at
its first failed test, so only the number of strata needs correction.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.llm.spread import settled
from tabloom.llm.text_stats import with_text_stats
from tabloom.sources.tables import read_table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
MAX_FALSE_REJECTION = 0.03
ERROR_RATE = 0.05
LOST_GOOD_WEIGHT = 5.0
MIN_GAIN = 0.01
MAX_STRATA = 1000
GOOD_TAILS = [0.9, 0.95, 0.98, 0.99, 0.995, 0.999, 1.0]
OTHERS = ""


# What rules compare with a cutoff, as SQL over the counts of a text.
RATIOS = {
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "repeated_lines_per_word": "n_dup_lines / greatest(n_words, 1)",
    "word_length": "word_chars / greatest(n_words, 1)",
}


def with_ratios(stats: DataFrame, ratios: dict[str, str]) -> DataFrame:
    return stats.withColumns({name: F.expr(sql) for name, sql in ratios.items()})


def base_failed() -> Column:
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def at_most(k: int, n: int, p: float) -> float:
    """Exact chance of at most ``k`` successes in ``n`` trials of chance ``p``."""
    if k >= n:
        return 1.0
    logs = (math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1)
            + i * math.log(p) + (n - i) * math.log1p(-p) for i in range(k + 1))
    return min(1.0, math.fsum(map(math.exp, logs)))


def propose_rules(labelled: DataFrame) -> list[tuple[str, float]]:
    """(ratio, cutoff) pairs, most useful first.

    Candidate cutoffs are upper quantiles of the good documents; each ratio keeps
    the one with the best balance of bad documents caught and good ones lost.
    """
    good, bad = F.col("quality") == 1, F.col("quality") == 0
    tails = labelled.where(good).agg(*[
        F.percentile_approx(name, F.array(*map(F.lit, GOOD_TAILS)), F.lit(100_000)).alias(name)
        for name in RATIOS]).first()
    cuts = [(name, cut) for name in RATIOS for cut in sorted(set(tails[name] or []))]
    if not cuts:
        return []
    counts = labelled.agg(
        F.count_if(good).alias("good"), F.count_if(bad).alias("bad"),
        *[F.count_if(side & (F.col(name) > cut)).alias(f"{label}{i}")
          for i, (name, cut) in enumerate(cuts) for label, side in (("g", good), ("b", bad))]
    ).first()
    best: dict[str, tuple[float, float]] = {}
    for i, (name, cut) in enumerate(cuts):
        gain = (counts[f"b{i}"] / max(counts["bad"], 1)
                - LOST_GOOD_WEIGHT * counts[f"g{i}"] / max(counts["good"], 1))
        best[name] = max(best.get(name, (MIN_GAIN, math.inf)), (gain, cut))
    ranked = sorted(((gain, name, cut) for name, (gain, cut) in best.items() if gain > MIN_GAIN),
                    reverse=True)
    return [(name, cut) for _, name, cut in ranked]


def first_broken(rules: list[tuple[str, float]]) -> Column:
    """Number of the first rule that a document breaks, null if it breaks none."""
    return F.coalesce(F.lit(None).cast("int"), *[
        F.when(F.col(name) > cut, F.lit(i)) for i, (name, cut) in enumerate(rules)])


def certify(holdout: DataFrame, rules: list[tuple[str, float]], max_false_rejection: float,
            error_rate: float) -> dict[str, int]:
    """How many of the rules, in their order, may act in each stratum.

    ``holdout`` has ``stratum`` and the ratios of good documents.  Strata with too
    few documents for any test, and those beyond the 1,000 largest, are tested
    together as the stratum ``""``.
    """
    broken = holdout.groupBy("stratum", first_broken(rules).alias("rule")).count()
    sizes = broken.groupBy("stratum").agg(F.sum("count").alias("n"))
    least = math.log(error_rate / 2) / math.log1p(-max_false_rejection)
    own = [r["stratum"] for r in sizes.where(F.col("n") >= least)
           .orderBy(F.desc("n"), "stratum").limit(MAX_STRATA).collect()]
    named = F.when(F.col("stratum").isin(own), F.col("stratum")).otherwise(F.lit(OTHERS))
    counts: dict[str, dict] = {}
    for r in broken.groupBy(named.alias("s"), "rule").agg(F.sum("count").alias("n")).collect():
        counts.setdefault(r["s"], {})[r["rule"]] = r["n"]
    active = {OTHERS: 0}
    for stratum, by_rule in counts.items():
        n, lost, active[stratum] = sum(by_rule.values()), 0, 0
        for i in range(len(rules)):
            lost += by_rule.get(i, 0)
            if at_most(lost, n, max_false_rejection) > error_rate / len(counts):
                break
            active[stratum] = i + 1
    return active


def judge(docs: DataFrame, labels: DataFrame, stratum: str = "lang",
          max_false_rejection: float = MAX_FALSE_REJECTION,
          error_rate: float = ERROR_RATE) -> DataFrame:
    """One row per document: its counts, ``base_failed`` and ``kept``.

    With a chance of at least 1 - ``error_rate``, the learned rules reject at most
    ``max_false_rejection`` of the good documents of every stratum.  Documents
    with null text count as empty and fail the base rules; a null stratum belongs
    to the pooled one; labels that are null or have no document are ignored.
    Without enough labels no learned rule acts.
    """
    known = docs.select("doc_id", F.coalesce(F.col(stratum), F.lit(OTHERS)).alias("stratum"),
                        F.col("text"))
    stats = with_ratios(settled(with_text_stats(known)), RATIOS).withColumn(
        "base_failed", base_failed())
    labelled = (stats.where(~F.col("base_failed"))
                .join(labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality"),
                      "doc_id"))
    proposing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0
    rules = propose_rules(labelled.where(proposing))
    active = certify(labelled.where(~proposing & (F.col("quality") == 1)), rules,
                     max_false_rejection, error_rate) if rules else {OTHERS: 0}
    limits = F.create_map(*[F.lit(x) for pair in active.items() for x in pair])
    limit = F.coalesce(F.try_element_at(limits, F.col("stratum")), F.lit(active[OTHERS]))
    broken = F.coalesce(first_broken(rules) < limit, F.lit(False))
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed",
                        (~F.col("base_failed") & ~broken).alias("kept"))


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts and verdict of every document, with cutoffs certified on the labels."""
    return judge(read_table(spark, tables_dir, "documents"),
                 read_table(spark, tables_dir, "labels"))
