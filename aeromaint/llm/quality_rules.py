"""Quality rules for documents: text statistics and learned decision lists.

Statistics and rules are Spark expressions throughout.  A decision list is an
ordered list of rules like ``symbol_share > 0.02 AND upper_share <= 0.1``,
each rejecting the documents it matches.  It is learned from labelled
statistics by sequential covering: a rule grows condition by condition while
that makes it purer, is pruned back on rows it was not grown on, and the
documents it covers are set aside before the next rule is grown.
"""

from __future__ import annotations

import operator
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
MEASURES = ("symbol_share", "repeat_share", "duplicate_line_share", "distinct_share", "upper_share", "word_length")


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Counts over the words and lines of whole texts, and the shares rules are made of.

    Words are separated by ASCII white space.  ``n_repeat_words`` counts words
    inside a window of three words that occurs more than once in the text,
    ``n_dup_lines`` lines with a word that equal an earlier line.  A null or
    wordless text has zero everywhere.  Rows repeat as they do in ``docs``.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = docs.select(F.col(id_column), text.alias("text"))
    split = base.select(
        id_column,
        F.filter(F.split("text", WHITE_SPACE + "+"), lambda x: x != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_upper"),
    )
    count = F.size("words")
    windows = F.when(count >= 3, F.transform(F.sequence(F.lit(0), count - 3), lambda i: F.xxhash64(
        F.get("words", i), F.get("words", i + 1), F.get("words", i + 2)))).otherwise(
        F.array().cast("array<bigint>"))
    counted = split.select(
        id_column, "n_symbols", "n_upper",
        count.cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.size(F.array_distinct("words")).cast("long").alias("n_distinct"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Only texts in which some window repeats need their windows sorted.
    in_order = F.when(
        F.size(F.array_distinct("windows")) < F.size("windows"),
        F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    ordered = counted.withColumn("ordered", in_order).drop("windows")
    repeated = F.filter("ordered", lambda x, k: (
        F.coalesce(F.get("ordered", k - 1)["h"] == x["h"], F.lit(False))
        | F.coalesce(F.get("ordered", k + 1)["h"] == x["h"], F.lit(False))))
    covered = F.array_distinct(F.flatten(F.transform(repeated, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    found = ordered.withColumn(
        "n_repeat_words", F.when(F.col("ordered").isNull(), F.lit(0)).otherwise(F.size(covered)).cast("long")
    ).drop("ordered")

    def share(part: str, whole: str) -> Column:
        return F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(F.lit(0.0))

    return found.select(
        id_column, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "n_lines").alias("duplicate_line_share"),
        share("n_distinct", "n_words").alias("distinct_share"),
        share("n_upper", "word_chars").alias("upper_share"),
        share("word_chars", "n_words").alias("word_length"),
    )


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = list[Condition]


def matches(rule: Rule) -> Column:
    return reduce(operator.and_, (c.column() for c in rule), F.lit(True))


def rule_number(rules: list[Rule]) -> Column:
    """The first rule that matches, from 1; 0 if none does."""
    found = F.lit(0)
    for number, rule in reversed(list(enumerate(rules, 1))):
        found = F.when(matches(rule), F.lit(number)).otherwise(found)
    return found


def learn_rules(labelled: DataFrame, least_purity: float = 0.8, steps: int = 24) -> list[Rule]:
    """Rules for documents labelled bad, from rows with ``MEASURES`` and a boolean ``bad``.

    Thresholds are taken from ``steps`` quantiles of each measure, over all rows
    and over the bad ones.  Two rows in three grow rules, the third prunes them
    (by ``pruning``, a boolean column).  Learning ends when the next rule is not pure
    enough on either part, so there are as many rules as kinds of bad rows that both
    parts know.  Without bad or without good rows there are no rules.
    """
    shares = [(i + 0.5) / steps for i in range(steps)]
    cuts = labelled.agg(
        *(F.percentile_approx(m, shares, 10_000).alias(m) for m in MEASURES),
        *(F.percentile_approx(F.when(F.col("bad"), F.col(m)), shares, 10_000).alias(f"bad_{m}") for m in MEASURES),
    ).first()
    thresholds = {m: sorted({*(cuts[m] or []), *(cuts[f"bad_{m}"] or [])}) for m in MEASURES}
    rules: list[Rule] = []
    rest = labelled
    while any(thresholds.values()):
        rule = _grown(rest.where(~F.col("pruning")), thresholds)
        rule = _pruned(rest, rule, least_purity) if rule else []
        if not rule:
            break
        rules.append(rule)
        rest = rest.where(~matches(rule))
    return rules


def _grown(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Adds the condition with the best gain until the rule covers bad rows only or none gains."""
    rule: Rule = []
    while True:
        steps = F.explode(F.array(*(F.struct(
            F.lit(m).alias("measure"),
            reduce(operator.add, ((F.col(m) > t).cast("int") for t in thresholds[m]), F.lit(0)).alias("step"))
            for m in MEASURES if thresholds[m])))
        table = (rows.where(matches(rule)).select("bad", steps.alias("s")).groupBy("s.measure", "s.step")
                 .agg(F.sum(F.col("bad").cast("int")).alias("bad"), F.count("*").alias("n")).collect())
        counts: dict[str, dict[int, tuple[int, int]]] = {}
        for row in table:
            counts.setdefault(row["measure"], {})[row["step"]] = (row["bad"], row["n"])
        if not counts:
            break
        all_bad, all_rows = (sum(x[i] for x in next(iter(counts.values())).values()) for i in (0, 1))
        best = None
        for measure in MEASURES:
            above_bad = above = 0
            for step in range(len(thresholds[measure]), 0, -1):
                bad, n = counts.get(measure, {}).get(step, (0, 0))
                above_bad, above = above_bad + bad, above + n
                for is_above, part_bad, part in ((True, above_bad, above),
                                                 (False, all_bad - above_bad, all_rows - above)):
                    gain = part_bad * (_purity(part_bad, part) - _purity(all_bad, all_rows))
                    if part < all_rows and gain > 1e-9 and (best is None or gain > best[0]):
                        best = (gain, Condition(measure, is_above, thresholds[measure][step - 1]))
        if best is None or all_bad == all_rows:
            break
        rule.append(best[1])
    return rule


def _purity(bad: int, rows: int) -> float:
    return (bad + 1) / (rows + 2)


def _pruned(rows: DataFrame, rule: Rule, least_purity: float) -> Rule:
    """The shortest beginning of the rule that does best on the pruning rows."""
    fronts = [rule[:n] for n in range(1, len(rule) + 1)]
    held = F.col("pruning")
    found = rows.agg(*(F.count_if(matches(front) & part & kind).alias(f"{name}{i}")
                       for i, front in enumerate(fronts)
                       for name, part, kind in (("bad", held, F.col("bad")), ("all", held, F.lit(True)),
                                                ("grown_bad", ~held, F.col("bad")), ("grown_all", ~held, F.lit(True))))).first()
    best = max(range(len(fronts)), key=lambda i: (
        (2 * found[f"bad{i}"] - found[f"all{i}"]) / (found[f"all{i}"] + 1), -i))
    pure = (_purity(found[f"grown_bad{best}"], found[f"grown_all{best}"]) >= least_purity
            and found[f"bad{best}"] >= max(1, least_purity * found[f"all{best}"]))
    return fronts[best] if pure else []


def judged_by_rules(statistics: DataFrame, labels: DataFrame, id_column: str = "doc_id",
                    label_column: str = "quality", least_words: int = 50,
                    most_repeated: int = 50) -> DataFrame:
    """``statistics`` with ``base_failed``, ``rule`` (0: none matches) and ``kept``.

    ``base_failed``: fewer than ``least_words`` words, or more than
    ``most_repeated`` percent of them repeated.  Rules are learned from the
    labelled rows that pass; 0 means bad.  Every row of ``statistics``, which
    should be a stored table, stays.
    """
    judged = statistics.withColumn(
        "base_failed",
        (F.col("n_words") < least_words) | (100 * F.col("n_repeat_words") > most_repeated * F.col("n_words")))
    known = labels.where(F.col(label_column).isNotNull()).groupBy(id_column).agg(F.min(label_column).alias("label"))
    labelled = judged.where("not base_failed").join(known, id_column).select(
        *MEASURES, (F.col("label") == 0).alias("bad"),
        (F.pmod(F.xxhash64(id_column), F.lit(3)) == 0).alias("pruning"))
    labelled = labelled.persist()
    rules = learn_rules(labelled)
    labelled.unpersist()
    return judged.withColumn("rule", rule_number(rules)).withColumn(
        "kept", ~F.col("base_failed") & (F.col("rule") == 0))
