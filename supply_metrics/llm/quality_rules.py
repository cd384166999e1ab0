"""Rule-based text quality: a table of thresholds compiled into one projection.

All measures are built-in column expressions over the text, so the whole table of
rules is evaluated in one pass over the documents, without a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supply_metrics.llm.storing import table

#: Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the be to of and that have with is was for in it this from "
    "der die das und ist nicht ein eine von zu mit den auf für "
    "le la les de des et un une est que dans pour pas "
    "el los las y en por con una del se es"
).split()

#: Intermediate columns, each computed once, in order. White space is ASCII only.
STEPS = [
    {"words": r"array_remove(split(text, '[\\x20\\x09-\\x0D]+'), '')",
     "lines": r"filter(split(text, '\n'), line -> rlike(line, '[^\\x20\\x09-\\x0D]'))"},
    {"windows": "if(size(words) < 3, array(), transform(sequence(0, size(words) - 3), "
                "i -> xxhash64(words[i], words[i + 1], words[i + 2])))"},
    # Only texts in which a window repeats need their windows sorted.
    {"ordered": "if(size(array_distinct(windows)) = size(windows), NULL, "
                "sort_array(transform(windows, (h, i) -> struct(h, i))))"},
    {"repeated": "sort_array(transform(filter(ordered, (w, k) -> coalesce(w.h = get(ordered, k - 1).h, false) "
                 "or coalesce(w.h = get(ordered, k + 1).h, false)), w -> w.i))"},
]

MEASURES = {
    "n_words": "size(words)",
    "word_chars": "length(array_join(words, ''))",
    "n_symbols": "length(regexp_replace(text, '[^#*$%&|<>]+', ''))",
    "n_dup_lines": "size(lines) - size(array_distinct(lines))",
    # Windows overlap: each repeated one adds the words that the one before doesn't cover.
    "n_repeat_words": "coalesce(aggregate(repeated, struct(0 AS n, -3 AS last), (seen, i) -> "
                      "struct(seen.n + least(3, i - seen.last) AS n, i AS last), seen -> seen.n), 0)",
    "n_lines": "size(lines)",
    "n_stop_words": "size(filter(words, w -> w IN ({})))".format(", ".join(f"'{w}'" for w in dict.fromkeys(STOP_WORDS))),
}


class Rule(NamedTuple):
    """A ratio of two measures that must lie within ``lowest`` and ``highest``."""
    name: str
    measure: str
    per: str | None = None
    lowest: float | None = None
    highest: float | None = None

    def broken(self) -> Column:
        value = F.col(self.measure) / F.greatest(F.col(self.per), F.lit(1)) if self.per else F.col(self.measure)
        out = F.lit(False)
        if self.lowest is not None:
            out = out | (value < self.lowest)
        if self.highest is not None:
            out = out | (value > self.highest)
        return out


#: Texts that break one of these are rejected whatever the other rules say.
BASE_RULES = [
    Rule("too_few_words", "n_words", lowest=50),
    Rule("repeated_words", "n_repeat_words", "n_words", highest=0.5),
]
RULES = [
    Rule("word_length", "word_chars", "n_words", 3, 10),
    Rule("symbols", "n_symbols", "n_words", highest=0.1),
    # Prose lies well above this share, lists of names and codes near 0.
    Rule("stop_words", "n_stop_words", "n_words", lowest=0.05),
    Rule("repeated_lines", "n_dup_lines", "n_lines", highest=0.5),
]


def judged(docs: DataFrame, rules: list[Rule], base_rules: list[Rule]) -> DataFrame:
    """The rows of ``docs`` as a struct ``row``, with their measures and ``broken_rules``."""
    out = docs.select(F.struct(*docs.columns).alias("row"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    for step in STEPS:
        out = out.select("*", *(F.expr(e).alias(name) for name, e in step.items()))
    out = out.select("row", *(F.expr(e).cast("long").alias(name) for name, e in MEASURES.items()))
    broken = F.array(*(F.when(r.broken(), r.name) for r in [*base_rules, *rules]))
    broken = F.filter(broken, lambda name: name.isNotNull()).alias("broken_rules")
    # A later filter on these columns stays above inline(). Below the steps, it would repeat them for each use.
    return out.select(F.inline(F.array(F.struct("row", *MEASURES, broken))))


def apply_rules(docs: DataFrame, rules: list[Rule] = RULES, base_rules: list[Rule] = BASE_RULES) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, the measures, ``base_failed``, ``kept``, ``broken_rules``.

    A NULL text counts as one without words; it fails, as every text of under 50 words.
    Repeated rows are judged each; other columns of ``docs`` are ignored.
    """
    return judged(docs.select("doc_id", "text"), rules, base_rules).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        F.arrays_overlap("broken_rules", F.array(*(F.lit(r.name) for r in base_rules))).alias("base_failed"),
        (F.size("broken_rules") == 0).alias("kept"), "n_lines", "n_stop_words", "broken_rules",
    )


def keep_good(docs: DataFrame, rules: list[Rule] = RULES, base_rules: list[Rule] = BASE_RULES) -> DataFrame:
    """The rows of ``docs`` that break no rule, with their columns."""
    return judged(docs, rules, base_rules).where(F.size("broken_rules") == 0).select("row.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth training on, and which rule does each rejected one break?"""
    return apply_rules(table(spark, folder, "documents"))
