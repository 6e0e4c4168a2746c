"""Learned decision lists over text statistics.

Sequential covering writes one rule after another: a conjunction of thresholds is grown on two thirds of the
labelled documents, condition by condition, by the information gained about bad ones; it is pruned on the
last third, and what it covers is put aside for the next rule. The list becomes one conditional expression.
Learning needs counts only, which Spark takes over the labelled rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dichot.llm.storage import stored

SYMBOLS = "#*$%&|<>"

#: Words in 3-word windows that the text has twice or more. Each window becomes one number, its hash above its
#: place, so sorting brings equal windows together. ``transform(array(x), v -> ...)[0]`` works a value out once; a column
#: made in an earlier select would be worked out again for every element.
REPEATED_WORDS = """
if(size(words) < 3, 0L, transform(array(cast(ceil(log2(size(words))) as int)), bits ->
  transform(array(sort_array(transform(sequence(0, size(words) - 3), i ->
      shiftleft(xxhash64(get(words, i), get(words, i + 1), get(words, i + 2)), bits) | i))), w ->
    aggregate(
      sort_array(transform(
        filter(w, (x, k) -> coalesce(shiftrightunsigned(x ^ get(w, k - 1), bits) = 0, false)
                         or coalesce(shiftrightunsigned(x ^ get(w, k + 1), bits) = 0, false)),
        x -> x & (shiftleft(1L, bits) - 1))),
      named_struct('last', 0L, 'total', 0L),
      (a, at) -> named_struct('last', at + 3, 'total', a.total + at + 3 - greatest(at, a.last)),
      a -> a.total)
  )[0]
)[0])
"""
WORD_STATISTICS = rf"""
transform(array(filter(split(body, '[ \\t\\n\\x0B\\f\\r]+'), w -> w <> '')), words -> named_struct(
  'n_words', cast(size(words) as bigint),
  'word_chars', aggregate(words, 0L, (n, w) -> n + length(w)),
  'n_repeat_words', {REPEATED_WORDS}
))[0]
"""

STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` (text and any others) as columns ``doc``, the row, and STATISTICS; a null text has no words."""
    rows = docs.select(
        F.struct(*(docs[f"`{c}`"] for c in docs.columns)).alias("doc"), F.coalesce(docs["text"], F.lit("")).alias("body")
    )
    full_lines = F.filter(F.split("body", "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    return rows.select(
        "doc",
        F.expr(WORD_STATISTICS).alias("of_words"),
        F.transform(F.array(full_lines), lambda x: F.size(x) - F.size(F.array_distinct(x)))[0].cast("long").alias("n_dup_lines"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.length(F.regexp_replace("body", r"\P{Lu}+", "")).cast("long").alias("n_capitals"),
    ).select("doc", "of_words.*", "n_symbols", "n_dup_lines", "n_capitals")


def fails_base() -> Column:
    """Too short, or mostly repeated: under 50 words, or over half of them in repeated 3-word windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


#: What rules may ask about: shares of the statistics, so long and short texts compare.
MEASURES = {
    "word_length": "coalesce(try_divide(word_chars, n_words), 0D)",
    "symbols_per_word": "coalesce(try_divide(n_symbols, n_words), 0D)",
    "duplicate_lines_per_word": "coalesce(try_divide(n_dup_lines, n_words), 0D)",
    "repeated_share": "coalesce(try_divide(n_repeat_words, n_words), 0D)",
    "capital_share": "coalesce(try_divide(n_capitals, word_chars), 0D)",
}


@dataclass(frozen=True)
class Condition:
    """``measure`` lies above ``threshold``, or not above it."""

    measure: str
    above: bool
    threshold: float

    def column(self, measures: dict[str, str] = MEASURES) -> Column:
        value = F.expr(measures[self.measure])
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule, measures: dict[str, str] = MEASURES) -> Column:
    return reduce(lambda a, b: a & b, (c.column(measures) for c in rule), F.lit(True))


def verdict(rules: list[Rule]) -> Column:
    """The decision list over STATISTICS: the first rule that covers a document rejects it; others are kept."""
    return reduce(lambda kept, rule: F.when(covers(rule), False).otherwise(kept), reversed(rules), F.lit(True))


def learn_rules(
    examples: DataFrame, thresholds: int = 32, max_rules: int = 8, max_conditions: int = 4, min_precision: float = 0.8,
) -> list[Rule]:
    """Rules for bad documents from ``examples``: STATISTICS, ``bad`` (0 or 1) and ``fold`` (0, 1 or 2).

    A rule is taken if at least ``min_precision`` of what it covers in fold 2 is bad, and learning ends with
    the first that is not. Ties go to the first measure and the lower threshold. Without bad examples there
    are no rules.
    """
    rows = stored(examples.select(*(F.expr(c).alias(m) for m, c in MEASURES.items()), "bad", "fold"))
    measures = {m: m for m in MEASURES}
    quantiles = [k / thresholds for k in range(1, thresholds)]
    found = rows.agg(*(F.percentile_approx(m, quantiles, 10_000).alias(m) for m in MEASURES)).first()
    cuts = {m: sorted(set(found[m] or [])) for m in MEASURES}
    def level(measure: str) -> Column:
        """How many of the measure's thresholds a row's value is above."""
        above = F.filter(F.lit(cuts[measure]).cast("array<double>"), lambda cut: F.col(measure) > cut)
        return F.struct(F.lit(measure).alias("measure"), F.size(above).alias("level"))

    levels = F.explode(F.array(*map(level, MEASURES))).alias("x")
    rules: list[Rule] = []
    left = F.lit(True)
    while len(rules) < max_rules:
        rule: Rule = ()
        while len(rule) < max_conditions:
            grown = rows.where((F.col("fold") < 2) & left & covers(rule, measures)).select("bad", levels)
            counts = grown.groupBy("x.measure", "x.level").agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect()
            if not (best := best_condition(counts, cuts)):
                break
            rule = (*rule, best)
        if not rule or not (rule := pruned(rows.where((F.col("fold") == 2) & left), rule, measures, min_precision)):
            break
        rules.append(rule)
        left = left & ~covers(rule, measures)
    return rules


def best_condition(counts: list, cuts: dict[str, list[float]]) -> Condition | None:
    """The condition that tells most about bad rows, from the rows and bad rows at each level."""
    table = {(r["measure"], r["level"]): (r["bad"], r["n"]) for r in counts}
    best, most = None, 0.0
    for measure, own in cuts.items():
        levels = [table.get((measure, k), (0, 0)) for k in range(len(own) + 1)]
        all_bad, all_n = (sum(x) for x in zip(*levels, strict=True))
        if all_bad in (0, all_n):
            return None
        bad = n = 0
        for threshold, (more_bad, more) in zip(own, levels, strict=False):
            bad, n = bad + more_bad, n + more
            for above, b, m in ((False, bad, n), (True, all_bad - bad, all_n - n)):
                gain = b * (log2(b / m) - log2(all_bad / all_n)) if b else 0.0
                if gain > most:
                    best, most = Condition(measure, above, threshold), gain
    return best


def pruned(rows: DataFrame, rule: Rule, measures: dict[str, str], min_precision: float) -> Rule | None:
    """The beginning of ``rule`` with the best balance of bad over good rows, if it is precise enough."""
    counts = rows.agg(*(
        F.coalesce(F.sum(F.when(covers(rule[:k], measures), value)), F.lit(0)).alias(f"{name}{k}")
        for k in range(1, len(rule) + 1) for name, value in (("bad", F.col("bad")), ("n", F.lit(1)))
    )).first()
    score = lambda k: (2 * counts[f"bad{k}"] - counts[f"n{k}"]) / max(counts[f"n{k}"], 1)
    k = max(range(1, len(rule) + 1), key=lambda k: (score(k), -k))
    return rule[:k] if counts[f"bad{k}"] >= max(1, min_precision * counts[f"n{k}"]) else None


def judge(docs: DataFrame, labels: DataFrame, max_labelled: int = 20_000) -> tuple[DataFrame, list[Rule]]:
    """Learn a list from ``labels`` (doc_id, quality 0 or 1) and apply it to ``docs`` (doc_id, text).

    At most ``max_labelled`` labels are learned from, the lowest by a hash of doc_id. Returns the rules and,
    for each document, doc_id, STATISTICS, ``base_failed`` and ``kept``. Null labels are not used. Repeated
    rows are judged alike, and extra columns are not used. With no labels, the base rules decide alone.
    """
    order = F.xxhash64("doc_id")
    chosen = labels.where("doc_id is not null and quality in (0, 1)").select("doc_id", (1 - F.col("quality")).alias("bad")).orderBy(order, "doc_id").limit(max_labelled)
    own = docs.select("doc_id", "text")
    # A bounded sample, so it can be broadcast.
    labelled = with_statistics(own.join(F.broadcast(chosen), "doc_id"))
    fold = F.pmod(F.xxhash64(F.lit("fold"), "doc.doc_id"), F.lit(3)).alias("fold")
    # Written first, or the filter would move below the join and measure every document.
    measured = stored(labelled.select(*STATISTICS, "doc.bad", fold))
    rules = learn_rules(measured.where(~fails_base()))
    found = with_statistics(own).select("doc.doc_id", *STATISTICS, fails_base().alias("base_failed"), (~fails_base() & verdict(rules)).alias("kept"))
    return found, rules
