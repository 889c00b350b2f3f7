"""Evaluate quality rules once and store the results in a ledger for reuse across policies.

The ledger holds each document's metrics and one failure bit per rule, a few dozen bytes in total.
Policies are bitmasks over those bits, so new policies and ablations never rescan the text.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_get,
    col,
    concat_ws,
    count,
    expr,
    inline,
    lit,
    struct,
    when,
)

from fleetgauge.llm.text_measures import measure_text


class Rule(NamedTuple):
    """A quality rule that fails when a document's metrics match the SQL predicate ``fails_if``."""

    name: str
    fails_if: str


class Policy(NamedTuple):
    """A filter policy allowing no ``fatal`` failures and at most ``tolerance`` ``minor`` ones."""

    version: int
    fatal: tuple[str, ...]
    minor: tuple[str, ...] = ()
    tolerance: int = 0


# Thresholds follow MassiveText (Rae et al., 2021) where it has an equivalent rule.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repetitive", "100 * n_repeat_words > 50 * n_words"),
    Rule("many_symbols", "100 * n_symbols > 10 * n_words"),
    Rule("few_alphabetic_words", "100 * n_alpha_words < 80 * n_words"),
    Rule("shouting", "100 * n_upper_words > 50 * n_words"),
    Rule("repeated_lines", "100 * n_dup_lines > 30 * n_lines"),
    Rule("odd_word_length", "word_chars NOT BETWEEN 3 * n_words AND 10 * n_words"),
    Rule("small_vocabulary", "n_distinct_words * n_distinct_words < 4 * n_words"),
    Rule("too_long", "n_words > 100000"),
)

BASE_POLICY = Policy(version=1, fatal=("too_short", "repetitive"))
CURRENT_POLICY = Policy(
    version=2,
    fatal=(*BASE_POLICY.fatal, "many_symbols", "few_alphabetic_words", "shouting"),
    minor=("repeated_lines", "odd_word_length", "small_vocabulary", "too_long"),
    tolerance=1,
)

_MAX_RULES = 63


def write_ledger(
    documents: DataFrame, path: str, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Evaluate every rule once, write the ledger to the new directory ``path`` and return it.

    The ledger has one row per input row, including null and duplicate ids. It holds ``doc_id``, the
    metrics from `fleetgauge.llm.text_measures` and the ``failures`` bitmask (bit i for rule i). The
    rules are stored in that column's metadata, so a ledger stays readable when `RULES` changes. All
    metrics are 0 for a null or empty text, and a metric exactly at a threshold passes.
    """
    if not len({rule.name for rule in rules}) == len(rules) <= _MAX_RULES:
        raise ValueError(
            f"A ledger holds up to {_MAX_RULES} rules with distinct names."
        )
    failures = lit(0).cast("bigint")
    for bit, rule in enumerate(rules):
        failures = failures.bitwiseOR(when(expr(rule.fails_if), 1 << bit).otherwise(0))
    metadata = {
        "rules": [r.name for r in rules],
        "conditions": [r.fails_if for r in rules],
    }
    ledger = (
        documents.select("doc_id", measure_text().alias("measures"))
        .select("doc_id", "measures.*")
        .select("*", failures.alias("failures", metadata=metadata))
    )
    ledger.write.parquet(path)
    return documents.sparkSession.read.schema(ledger.schema).parquet(path)


def passes_policy(ledger: DataFrame, policy: Policy) -> Column:
    """Return a boolean column that is true for ledger rows that pass ``policy``."""
    return _passes_policy(col("failures"), _get_rule_names(ledger), policy)


def apply_policy(ledger: DataFrame, policy: Policy = CURRENT_POLICY) -> DataFrame:
    """Add ``kept``, ``policy_version`` and the comma-separated ``failed_rules``."""
    failed_rules = [
        when(bit_get("failures", lit(bit)) == 1, name)
        for bit, name in enumerate(_get_rule_names(ledger))
    ]
    return ledger.withColumns(
        {
            "kept": passes_policy(ledger, policy),
            "policy_version": lit(policy.version),
            "failed_rules": concat_ws(",", *failed_rules),
        }
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = (BASE_POLICY, CURRENT_POLICY)
) -> DataFrame:
    """Compute the effect of dropping each rule, with one row per ``policy_version`` and ``rule``.

    ``failing`` counts documents that fail the rule and ``kept`` those that pass the policy.
    ``regained`` and ``regained_words`` count the extra documents and words kept without the rule.
    The ledger is pre-aggregated by failure bitmask, so any number of policies takes one small scan.
    """
    names = _get_rule_names(ledger)
    failures = col("failures")
    ablations = [
        struct(
            lit(policy.version).alias("policy_version"),
            lit(name).alias("rule"),
            (failures.bitwiseAND(1 << bit) != 0).alias("fails"),
            _passes_policy(failures, names, policy).alias("passes"),
            _passes_policy(failures.bitwiseAND(~(1 << bit)), names, policy).alias(
                "passes_without"
            ),
        )
        for policy in policies
        for bit, name in enumerate(names)
    ]
    return (
        ledger.groupBy("failures")
        .agg(count("*").alias("documents"), F.sum("n_words").alias("words"))
        .select("documents", "words", inline(array(*ablations)))
        .groupBy("policy_version", "rule")
        .agg(
            expr("sum(if(fails, documents, 0)) AS failing"),
            expr("sum(if(passes, documents, 0)) AS kept"),
            expr("sum(if(passes_without AND NOT passes, documents, 0)) AS regained"),
            expr("sum(if(passes_without AND NOT passes, words, 0)) AS regained_words"),
        )
    )


def _get_rule_names(ledger: DataFrame) -> list[str]:
    return ledger.schema["failures"].metadata["rules"]


def _passes_policy(failures: Column, rule_names: list[str], policy: Policy) -> Column:
    def to_mask(rules: Iterable[str]) -> int:
        if unknown := set(rules) - set(rule_names):
            raise ValueError(f"The ledger has no rule {', '.join(sorted(unknown))}.")
        return sum(1 << rule_names.index(rule) for rule in set(rules))

    minor_failures = bit_count(failures.bitwiseAND(to_mask(policy.minor)))
    return (failures.bitwiseAND(to_mask(policy.fatal)) == 0) & (
        minor_failures <= policy.tolerance
    )
