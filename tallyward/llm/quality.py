"""Rule-based document quality filtering, with results stored as failure bitmasks.

:func:`build_ledger` scans the texts once and produces the ledger: one row per document with its
metrics and a bitmask of the rules it fails. A policy is a versioned mask over those bits, so
applying a different policy or running rule ablations never rescans the texts.
"""

import operator
import string
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyward.llm.arrays import range_coverage_mask, run_offsets, sliced_udf
from tallyward.llm.frames import unique_column_name
from tallyward.llm.insults import INSULTS, count_insults, expand_word_variants
from tallyward.llm.words import WordBatch, hash_bytes, splitmix64

METRIC_NAMES = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_letters",
    "n_capitals",
    "n_exclamations",
    "n_insults",
)
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class Rule:
    """A threshold on a metric, given as an absolute ``count`` or a ``percent`` of another metric.

    The rule fails above the threshold, or below it if ``is_minimum`` is set. If both thresholds are
    given, both must be violated. Persisted ledgers outlive code changes, so never reuse a bit:
    changing a threshold requires a new rule with a new bit.
    """

    bit: int
    name: str
    measurement: str
    is_minimum: bool = False
    count: int | None = None
    percent: int | None = None
    of: str = "n_words"

    def fails(self, metrics: Column) -> Column:
        """Return whether a struct of :data:`METRIC_NAMES` fails this rule."""
        violates = operator.lt if self.is_minimum else operator.gt
        value, conditions = metrics[self.measurement], []
        if self.count is not None:
            conditions.append(violates(value, self.count))
        if self.percent is not None:
            conditions.append(violates(100 * value, self.percent * metrics[self.of]))
        return reduce(operator.and_, conditions)


RULES = (
    Rule(0, "too_short", "n_words", is_minimum=True, count=50),
    Rule(1, "repeated_phrases", "n_repeat_words", percent=50),
    Rule(2, "symbol_heavy", "n_symbols", percent=10),
    Rule(3, "repeated_lines", "n_dup_lines", percent=50, of="n_lines"),
    Rule(4, "tiny_words", "word_chars", is_minimum=True, percent=200),
    Rule(5, "huge_words", "word_chars", percent=1500),
    Rule(6, "few_letters", "n_letters", is_minimum=True, percent=60, of="word_chars"),
    Rule(7, "mostly_capitals", "n_capitals", percent=40, of="n_letters"),
    Rule(8, "exclaiming", "n_exclamations", percent=25),
    Rule(9, "abusive", "n_insults", count=1, percent=1),
)


@dataclass(frozen=True)
class Policy:
    """A versioned set of rules that a document must all pass to be kept."""

    version: str
    rules: tuple[str, ...]

    def bits(self, rules: Sequence[Rule] = RULES) -> dict[str, int]:
        """Map the name of each enforced rule to its bit value."""
        bit_by_name = {rule.name: 1 << rule.bit for rule in rules}
        if unknown := set(self.rules) - set(bit_by_name):
            raise ValueError(
                f"Policy {self.version} names unknown rules: {sorted(unknown)}"
            )
        return {name: bit_by_name[name] for name in self.rules}

    def violations(self, failures: Column, rules: Sequence[Rule] = RULES) -> Column:
        """Mask ``failures`` to the rules that this policy enforces."""
        return failures.bitwiseAND(F.lit(sum(self.bits(rules).values())).cast("long"))


BASE_POLICY = Policy("base-1", ("too_short", "repeated_phrases"))
STANDARD_POLICY = Policy(
    "standard-1",
    (
        *BASE_POLICY.rules,
        "symbol_heavy",
        "tiny_words",
        "huge_words",
        "few_letters",
        "mostly_capitals",
        "exclaiming",
        "abusive",
    ),
)
STRICT_POLICY = Policy("strict-1", (*STANDARD_POLICY.rules, "repeated_lines"))


def _count_lines(words: WordBatch) -> dict[str, np.ndarray]:
    """Count the non-blank lines in each text, and how many of them duplicate an earlier line."""
    ends = np.flatnonzero(words.data == ord("\n"))
    starts = np.concatenate([[0], ends + 1])[:-1]
    has_word = np.searchsorted(words.starts, starts) < np.searchsorted(
        words.starts, ends
    )
    starts, ends = starts[has_word], ends[has_word]
    rows = np.searchsorted(words.text_bounds, starts, side="right") - 1
    _, unique_idx = np.unique(
        hash_bytes(words.data, starts, ends) + splitmix64(splitmix64(rows)),
        return_index=True,
    )
    line_counts = np.bincount(rows, minlength=len(words.texts))
    distinct_counts = np.bincount(rows[unique_idx], minlength=len(words.texts))
    return {"n_lines": line_counts, "n_dup_lines": line_counts - distinct_counts}


def _count_repeated_words(words: WordBatch) -> np.ndarray:
    """Count the words in each text that are covered by an n-gram repeated within that text."""
    ngram_starts = np.flatnonzero(words.remaining >= REPEAT_WINDOW)
    keys = words.hash_windows(ngram_starts, REPEAT_WINDOW) + words.rows[
        ngram_starts
    ].astype(np.uint64)
    order = np.argsort(keys)
    occurrences = np.diff(run_offsets(keys[order]))
    repeat_starts = ngram_starts[order[np.repeat(occurrences > 1, occurrences)]]
    is_covered = range_coverage_mask(
        len(words), repeat_starts, repeat_starts + REPEAT_WINDOW
    )
    return np.bincount(words.rows[is_covered], minlength=len(words.texts))


def compute_metrics(text: Column | str, insults: Sequence[str] = INSULTS) -> Column:
    """Compute a struct of :data:`METRIC_NAMES` per text. Null or empty texts yield all zeros.

    Characters are counted as code points, and all non-ASCII characters count as letters.
    """
    insult_variants = expand_word_variants(insults)

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        words = WordBatch(texts)
        utf8_lead_bytes = bytes(range(0xC0, 0x100))
        metrics = words.count_bytes(
            word_chars=bytes(range(0x80)).translate(None, string.whitespace.encode())
            + utf8_lead_bytes,
            n_symbols=b"#*$%&|<>",
            n_letters=string.ascii_letters.encode() + utf8_lead_bytes,
            n_capitals=string.ascii_uppercase.encode(),
            n_exclamations=b"!",
        )
        metrics |= _count_lines(words)
        metrics["n_words"] = words.counts
        metrics["n_repeat_words"] = _count_repeated_words(words)
        metrics["n_insults"] = count_insults(texts, insult_variants)
        return pa.StructArray.from_arrays(
            [metrics[name] for name in METRIC_NAMES], METRIC_NAMES
        )

    return sliced_udf(
        compute_batch_metrics, ", ".join(f"{name} long" for name in METRIC_NAMES)
    )(text)


def failure_bitmask(metrics: Column, rules: Sequence[Rule] = RULES) -> Column:
    """Evaluate every rule on a metrics struct and encode the failures as a bitmask."""
    if len({rule.bit for rule in rules} & set(range(63))) < len(rules):
        raise ValueError("Each rule needs a bit of its own, from 0 to 62")
    bits = [F.shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in rules]
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits, F.lit(0).cast("long"))


def build_ledger(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    insults: Sequence[str] = INSULTS,
    key: str = "doc_id",
) -> DataFrame:
    """Return the ``key``, metrics and ``failures`` bitmask for each row, without a shuffle.

    Null texts are treated as empty. Null and duplicate ids pass through unchanged, other columns
    are ignored, and empty input produces an empty ledger.
    """
    metrics_df = docs.select(key, compute_metrics("text", insults).alias("measured"))
    failures = failure_bitmask(F.col("measured"), rules)
    return metrics_df.select(key, "measured.*", failures.alias("failures"))


def apply_policy(
    ledger: DataFrame, policy: Policy = STANDARD_POLICY, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``kept`` flag and ``policy`` version to the ledger, overwriting existing values."""
    is_kept = policy.violations(F.col("failures"), rules) == 0
    return ledger.withColumns({"kept": is_kept, "policy": F.lit(policy.version)})


def compute_rule_ablations(
    ledger: DataFrame,
    policies: Sequence[Policy] = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY),
    rules: Sequence[Rule] = RULES,
) -> DataFrame:
    """Compute the impact of each rule in each policy from one aggregation by failure bitmask.

    ``docs_failing`` counts the documents that fail the rule. ``docs_regained`` and
    ``words_regained`` cover those that fail no other rule in the policy, and so would be added to
    ``docs_kept`` if the rule were removed. An empty ledger produces no rows.
    """
    bitmask_counts_df = ledger.groupBy("failures").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    ablations = [
        F.struct(
            F.lit(policy.version).alias("policy"),
            F.lit(name).alias("rule"),
            F.lit(bit).cast("long").alias("bit"),
            policy.violations(F.col("failures"), rules).alias("violations"),
        )
        for policy in policies
        for name, bit in policy.bits(rules).items()
    ]
    violations = F.col("violations")
    bit = F.col("bit")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(column)).otherwise(0))

    return (
        bitmask_counts_df.select("docs", "words", F.inline(F.array(*ablations)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("docs", violations == 0).alias("docs_kept"),
            sum_if("docs", violations.bitwiseAND(bit) != 0).alias("docs_failing"),
            sum_if("docs", violations == bit).alias("docs_regained"),
            sum_if("words", violations == bit).alias("words_regained"),
        )
    )


def filter_by_policy(
    docs: DataFrame,
    policy: Policy = STANDARD_POLICY,
    rules: Sequence[Rule] = RULES,
    insults: Sequence[str] = INSULTS,
) -> DataFrame:
    """Return the rows that pass the policy, preserving all input columns regardless of name.

    Metrics are computed inline to avoid joining the texts to a ledger. Duplicate rows are kept or
    dropped together, and null texts are treated as empty.
    """
    metrics_col = unique_column_name(docs, "measured")
    violations = policy.violations(failure_bitmask(F.col(metrics_col), rules), rules)
    return (
        docs.withColumn(metrics_col, compute_metrics("text", insults))
        .filter(violations == 0)
        .drop(metrics_col)
    )
