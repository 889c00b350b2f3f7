from collections import Counter

import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.rule_ledger import (
    Policy,
    Rule,
    compute_ablations,
    apply_policy,
    write_ledger,
)
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, row_counts, make_df, generate_text

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def test_text_metrics_match_reference_sql(spark, corpus_dir):
    expected = run_sql(queries.TEXT_MEASURES_SQL, corpus_dir)
    ledger = queries.quality_rule_ledger(spark, corpus_dir)
    assert_same_table(ledger.select(*expected.column_names), expected)
    assert ledger.filter("base_failed AND kept").count() == 0


def test_filter_decisions_agree_with_quality_labels(spark, corpus_dir):
    ledger = queries.quality_rule_ledger(spark, corpus_dir).filter("NOT base_failed")
    labels = spark.read.parquet(f"{corpus_dir}/labels.parquet")
    confusion_matrix = row_counts(ledger.join(labels, "doc_id"), "quality", "kept")
    assert (
        confusion_matrix[1, False] + confusion_matrix[0, True]
        < 0.01 * confusion_matrix.total()
    )


def test_text_metrics_match_hand_computed_values(spark, tmp_path):
    cases = {
        "a a a a": (4, 4, 0, 0, 4),
        "a a a": (3, 3, 0, 0, 0),
        "a b c x a b\nc A b c": (10, 10, 0, 0, 6),
        "x\n \n \nx\nx \n\nx": (4, 4, 0, 2, 4),
        "é 🙂 <#>!": (2, 7, 3, 0, 0),
    }
    ledger = write_ledger(
        make_df(spark, list(enumerate(cases))), str(tmp_path / "ledger")
    )
    assert row_counts(ledger, "doc_id", *MEASURES) == Counter(
        (doc_id, *metrics) for doc_id, metrics in enumerate(cases.values())
    )


def test_metric_at_threshold_passes(spark, tmp_path):
    documents = make_df(spark, [(49, generate_text(1, 49)), (50, generate_text(1, 50))])
    decisions = apply_policy(write_ledger(documents, str(tmp_path / "ledger")))
    assert set(row_counts(decisions, "doc_id", "kept", "failed_rules")) == {
        (49, False, "too_short"),
        (50, True, ""),
    }


def test_policies_and_ablations_need_only_the_stored_ledger(spark, tmp_path):
    rules = [
        Rule("short", "n_words < 2"),
        Rule("signs", "n_symbols > 0"),
        Rule("loud", "n_upper_words > 0"),
    ]
    texts = ["fine text", "one", "some #", "LOUD #", "#"]
    write_ledger(
        make_df(spark, list(enumerate(texts))), str(tmp_path / "ledger"), rules
    )
    ledger = spark.read.parquet(str(tmp_path / "ledger"))
    lenient = Policy(1, ("short",), ("signs", "loud"), 1)
    strict = Policy(2, ("short", "signs"))

    assert set(row_counts(apply_policy(ledger, lenient).filter("kept"), "doc_id")) == {
        (0,),
        (2,),
    }
    assert set(row_counts(compute_ablations(ledger, [lenient, strict]))) == {
        (1, "short", 2, 2, 2, 2),
        (1, "signs", 3, 2, 1, 2),
        (1, "loud", 1, 2, 1, 2),
        (2, "short", 2, 1, 1, 1),
        (2, "signs", 3, 1, 2, 4),
        (2, "loud", 1, 1, 0, 0),
    }
    with pytest.raises(ValueError, match="no rule typo"):
        apply_policy(ledger, Policy(3, ("typo",)))


def test_handles_edge_cases_and_empty_input(odd_documents, no_documents, tmp_path):
    decisions = apply_policy(write_ledger(odd_documents, str(tmp_path / "odd")))
    expected = Counter(
        (doc_id, len((text or "").encode().split()))
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert row_counts(decisions, "doc_id", "n_words") == expected
    assert row_counts(decisions.filter("doc_id IN (1, 2, 3)"), *MEASURES, "kept") == {
        (0, 0, 0, 0, 0, False): 3
    }
    assert (
        compute_ablations(write_ledger(no_documents, str(tmp_path / "none"))).count()
        == 0
    )
