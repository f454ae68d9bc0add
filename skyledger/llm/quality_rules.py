"""Quality rules with thresholds that provably spare good documents.

Rules compare shares measured in the text (symbols, repeated lines, repeated
words) with cutoffs. Cutoffs are chosen per stratum, such as the language, from
labelled documents: a cutoff is only used if an exact binomial bound shows that it
rejects at most a given part of the good documents. Everything is built from
DataFrame functions.
"""

from __future__ import annotations

import math
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.expressions import let
from skyledger.session import cut_lineage

WHITE = r"\x20\x09-\x0D"
#: Words in the windows by which repeated wording is found.
WINDOW = 5
#: Cutoffs tried for every share, from the most lenient one down.
CUTOFFS = (0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.08, 0.06, 0.05, 0.04, 0.03, 0.02, 0.01)
SHARES = ("symbol_share", "dup_line_share", "repeat_share")


def _repeated_words(words: Column) -> Column:
    """Words that lie in a window found more than once."""

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

        def places(rows: Column) -> Column:
            alike = lambda k, row: F.coalesce(F.get(rows, k)["hash"] == row["hash"], F.lit(False))
            return F.sort_array(F.transform(F.filter(rows, lambda row, k: alike(k - 1, row) | alike(k + 1, row)), lambda row: row["at"]))

        steps = lambda at: F.transform(at, lambda p, k: F.least(F.coalesce(F.get(at, k + 1) - p, F.lit(WINDOW)), F.lit(WINDOW)))
        total = lambda at: F.aggregate(steps(at), F.lit(0).cast("long"), lambda a, b: a + b)
        repeated = let(let(ordered, places), total)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0).cast("long")).otherwise(repeated)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - WINDOW), lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) > WINDOW, let(windows, covered)).otherwise(F.lit(0).cast("long"))


def text_statistics(docs: DataFrame, text_column: str, *kept: Column) -> DataFrame:
    """``kept`` columns and the statistics of each text; null counts as empty.

    n_words, word_chars (characters in words), n_symbols, n_dup_lines (lines
    with a word that equal an earlier one) and n_repeat_words.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{WHITE}]"))
    of_words = lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        _repeated_words(words).alias("n_repeat_words"),
    )
    measured = docs.select(
        *kept,
        let(F.array_remove(F.split(text, f"[{WHITE}]+"), ""), of_words).alias("of_words"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        let(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")).alias("n_dup_lines"),
        let(lines, lambda x: F.size(x).cast("long")).alias("n_lines"),
    )
    names = [c for c in measured.columns if c != "of_words"]
    return measured.select(*names, "of_words.*")


def _log_factorial(n: Column) -> Column:
    """Stirling's series, taken ten steps up so that it is exact to 12 digits."""
    x = n + 11
    series = (x - 0.5) * F.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3)))
    for k in range(1, 11):
        series = series - F.log(n + k)
    return series


def binomial_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Chance of at most ``hits`` in ``trials`` if each has the chance ``rate``.

    Terms are added from ``hits`` down, each from the one before. Those further
    away than twelve deviations add nothing that a double can hold.
    """
    hits, trials = hits.cast("double"), trials.cast("double")
    top = F.exp(_log_factorial(trials) - _log_factorial(hits) - _log_factorial(trials - hits) + hits * math.log(rate) + (trials - hits) * math.log1p(-rate))
    reach = F.least(hits, 60 + 12 * F.ceil(F.sqrt(trials * rate))).cast("int")
    step = lambda state, i: F.struct(
        (state["term"] * (hits - i) / (trials - hits + i + 1) * ((1 - rate) / rate)).alias("term"),
        (state["total"] + state["term"]).alias("total"),
    )
    total = F.aggregate(F.sequence(F.lit(0), reach), F.struct(top.alias("term"), F.lit(0.0).alias("total")), step, lambda s: s["total"])
    return F.when(hits >= trials * rate, F.lit(1.0)).otherwise(F.least(total, F.lit(1.0)))


def safe_cutoffs(good: DataFrame, stratum: str, false_rejections: float, risk: float) -> DataFrame:
    """stratum, rule and cutoff: the strictest cutoff of each rule that is proven safe.

    ``good`` holds the shares of good labelled documents. The permitted part of
    false rejections is divided among the rules. Cutoffs are tested from the most
    lenient one down until one fails, which needs no correction for their number;
    ``risk``, the chance of any wrong claim, is divided among rules and strata.
    """
    rules = F.array(*(F.struct(F.lit(s).alias("rule"), F.col(s).alias("share")) for s in SHARES))
    passed = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.col("share")))
    counts = good.select(F.col(stratum).alias("stratum"), F.inline(rules)).groupBy("stratum", "rule", passed.alias("passed")).agg(F.count("*").alias("n"))
    # a document above cutoff number k passed fewer than k + 1 of them
    per_rule = counts.groupBy("stratum", "rule").agg(F.sum("n").alias("trials"), F.collect_list(F.struct("passed", "n")).alias("counts"))
    tests = per_rule.select("stratum", "rule", "trials", "counts", F.posexplode(F.array(*map(F.lit, CUTOFFS))).alias("k", "cutoff"))
    above = F.aggregate("counts", F.lit(0).cast("long"), lambda a, c: a + F.when(c["passed"] <= F.col("k"), c["n"]).otherwise(0))
    strata = Window.partitionBy(F.lit(0))
    tested = (
        tests.withColumn("strata", F.max(F.dense_rank().over(Window.orderBy("stratum"))).over(strata))
        .withColumn("chance", binomial_tail(above, F.col("trials"), false_rejections / len(SHARES)))
        .withColumn("fails", F.col("chance") > risk / (F.col("strata") * len(SHARES)))
    )
    first_fail = F.coalesce(F.min(F.when(F.col("fails"), F.col("k"))), F.lit(len(CUTOFFS)))
    last = tested.groupBy("stratum", "rule").agg(first_fail.alias("k")).where("k > 0")
    return last.select("stratum", "rule", F.element_at(F.array(*map(F.lit, CUTOFFS)), F.col("k")).alias("cutoff"))


def judge(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    false_rejections: float = 0.02,
    risk: float = 0.05,
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> DataFrame:
    """Statistics and verdict for every row of ``docs``.

    base_failed marks texts of under 10 words, or of which over a fifth lies in
    repeated windows. Of the others, kept is false where a share is above a
    cutoff learned from rows of ``labels`` with label 1 (see ``safe_cutoffs``).
    Strata with too few labels, and those without any, reject nothing more. Null
    texts are empty, and fail; null strata form one of their own; repeated
    rows get a verdict each; without rows the result is empty. Repeated labels of
    an id count once. Other columns of ``docs`` are not read.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    measured = text_statistics(docs, text_column, F.col(id_column).cast("long").alias("doc_id"), F.col(stratum).alias("stratum"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = cut_lineage(
        measured.select(
            "*",
            share("n_symbols", "word_chars").alias("symbol_share"),
            share("n_dup_lines", "n_lines").alias("dup_line_share"),
            share("n_repeat_words", "n_words").alias("repeat_share"),
            failed.alias("base_failed"),
        ),
        "text_statistics",
    )
    good = labels.where(F.col(label_column) == 1).select(F.col(id_column).cast("long").alias("doc_id")).distinct()
    cutoffs = safe_cutoffs(measured.where("NOT base_failed").join(good, "doc_id", "left_semi"), "stratum", false_rejections, risk)
    per_stratum = cutoffs.groupBy(F.col("stratum").alias("of")).agg(*(F.min(F.when(F.col("rule") == s, F.col("cutoff"))).alias(f"{s}_cutoff") for s in SHARES))
    above = [F.coalesce(F.col(s) > F.col(f"{s}_cutoff"), F.lit(False)) for s in SHARES]
    return measured.join(per_stratum, F.col("stratum").eqNullSafe(F.col("of")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & ~(above[0] | above[1] | above[2])).alias("kept"),
        *SHARES,
    )
