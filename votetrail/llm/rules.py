"""Quality rules as a ledger: texts are measured once, and policies are then bit masks.

Changing a policy, or asking what a rule contributes, needs only the ledger and not the texts.
Everything here is built-in SQL, and measuring needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from votetrail.llm.frames import doc_id, text_or_empty

WINDOW_WORDS = 3


@dataclass(frozen=True)
class Rule:
    """``fails`` is SQL over the measurements. Stored ledgers rely on a bit keeping its meaning."""

    bit: int
    name: str
    fails: str


@dataclass(frozen=True)
class FilterPolicy:
    """Rejects a document that fails any ``hard`` rule, or more than ``tolerated`` ``soft`` ones."""

    version: int
    hard: int
    soft: int = 0
    tolerated: int = 0

    def keeps(self, failures: Column) -> Column:
        """Whether a document with these failure bits stays."""
        soft_failures = F.bit_count(failures.bitwiseAND(self.soft))
        return (failures.bitwiseAND(self.hard) == 0) & (soft_failures <= self.tolerated)


RULES = (
    Rule(0, "too_short", "n_words < 50"),
    Rule(1, "repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule(2, "many_symbols", "100 * n_symbols > 20 * n_words"),
    Rule(3, "shouting", "100 * n_capitals > 50 * word_chars"),
    Rule(4, "repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule(5, "odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule(6, "few_letters", "100 * n_letters < 70 * word_chars"),
)


def build_rule_mask(*names: str, rules: Sequence[Rule] = RULES) -> int:
    """The bits of the named rules."""
    bits = {rule.name: rule.bit for rule in rules}
    return sum(1 << bits[name] for name in set(names))


BASE_POLICY = FilterPolicy(
    version=1, hard=build_rule_mask("too_short", "repeated_windows")
)
CURRENT_POLICY = FilterPolicy(
    version=2,
    hard=BASE_POLICY.hard | build_rule_mask("many_symbols", "shouting"),
    soft=build_rule_mask("repeated_lines", "odd_word_length", "few_letters"),
    tolerated=1,
)


def evaluate_rules(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row: ``doc_id``, the measurements of :func:`measure` and ``failures``, a bit per rule."""
    bits = (F.shiftleft(F.expr(rule.fails).cast("bigint"), rule.bit) for rule in rules)
    return compute_text_metrics(docs).withColumn(
        "failures", reduce(Column.bitwiseOR, bits)
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Count in each whole text, whose words are what ASCII white space separates:

    ``n_words``; ``word_chars``, their code points; ``n_symbols``, the characters ``#*$%&|<>``;
    ``n_letters`` and ``n_capitals`` of any script; ``n_lines`` with a word; ``n_dup_lines``, those
    equal to an earlier one; ``n_repeat_words``, the words in three-word windows that occur twice.

    A null or empty text measures 0 throughout. Every row is measured, whatever its id, and other
    columns are ignored.
    """
    text = F.col("text")
    split = docs.select(doc_id(), text_or_empty()).withColumns(
        {
            "words": F.array_remove(F.split(text, r"\s+"), ""),
            "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")),
        }
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": _count_characters(text, "#*$%&|<>"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_ngram_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_letters": _count_characters(text, r"\p{L}\p{M}"),
        "n_capitals": _count_characters(text, r"\p{Lu}"),
    }
    return split.select(
        "doc_id", *(n.cast("bigint").alias(name) for name, n in counts.items())
    )


def apply_policy(ledger: DataFrame, policy: FilterPolicy = CURRENT_POLICY) -> DataFrame:
    """The ledger with the policy's verdict ``kept`` and its ``policy_version``."""
    verdict = {
        "kept": policy.keeps(F.col("failures")),
        "policy_version": F.lit(policy.version),
    }
    return ledger.withColumns(verdict)


def compute_rule_ablation(
    ledger: DataFrame,
    policies: Sequence[FilterPolicy] = (BASE_POLICY, CURRENT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Per policy and rule: ``n_failed``, the documents and words regained if the rule were dropped,
    and ``always_with``, the bits that all of its failures share (null if it has none).

    The ledger is first reduced to its distinct bit patterns. An empty one gives no rows.
    """
    failures = F.col("failures")
    totals = (F.count("*").alias("n"), F.sum("n_words").alias("words"))
    patterns = ledger.groupBy(failures).agg(*totals)
    cases = [
        F.struct(
            F.lit(policy.version).alias("policy_version"),
            F.lit(rule.name).alias("rule"),
            (F.bit_get(failures, F.lit(rule.bit)) == 1).alias("failed"),
            policy.keeps(failures).alias("kept"),
            policy.keeps(failures.bitwiseAND(~(1 << rule.bit))).alias("kept_without"),
        )
        for policy in policies
        for rule in rules
    ]
    return (
        patterns.select("*", F.inline(F.array(*cases)))
        .groupBy("policy_version", "rule")
        .agg(
            F.expr("sum(IF(failed, n, 0)) AS n_failed"),
            F.expr("sum(IF(kept_without AND NOT kept, n, 0)) AS n_regained"),
            F.expr("sum(IF(kept_without AND NOT kept, words, 0)) AS words_regained"),
            F.expr("bit_and(IF(failed, failures, NULL)) AS always_with"),
        )
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{character_class}]++", ""))


def _count_repeated_ngram_words(words: Column) -> Column:
    """Sorting brings equal windows together. Each then covers the words up to the next one."""
    n_windows = F.size(words) - (WINDOW_WORDS - 1)
    shifted = [
        F.slice(words, at + 1, n_windows).alias(f"w{at}") for at in range(WINDOW_WORDS)
    ]
    windows = F.sort_array(
        F.arrays_zip(*shifted, F.sequence(F.lit(1), n_windows).alias("start"))
    )

    def same(left: Column, right: Column) -> Column:
        equal = (
            left[f"w{at}"].eqNullSafe(right[f"w{at}"])
            for at in reversed(range(WINDOW_WORDS))
        )
        return reduce(Column.__and__, equal)

    def repeated(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda own, at: same(own, F.get(ordered, at - 1))
            | same(own, F.get(ordered, at + 1)),
        )

    def covered(starts: Column) -> Column:
        gaps = F.transform(starts, lambda start, at: F.get(starts, at + 1) - start)
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(WINDOW_WORDS))
        )

    starts = F.sort_array(_evaluate_once(windows, repeated)["start"])
    return F.when(n_windows > 1, _evaluate_once(starts, covered)).otherwise(0)


def _evaluate_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value worked out once even where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]
