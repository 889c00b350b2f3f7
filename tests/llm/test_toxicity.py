import zlib
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from fleetgauge.llm import queries, toxicity
from fleetgauge.llm.segments import maximal_segments
from fleetgauge.llm.toxic_terms import NUM_FOLDS, count_terms
from fleetgauge.llm.toxicity import fit_toxicity
from tests.llm.corpora import (
    LABELS,
    EDGE_CASE_DOCUMENTS,
    row_counts,
    make_df,
    generate_text,
    read_stored_rows,
)

EXAMPLE_SCHEMA = pa.schema(
    {"text": pa.string(), "label": pa.int32(), "fold": pa.int64()}
)


def segments_by_brute_force(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find maximal segments by taking the shortest top-scoring span and recursing on both sides."""
    spans = [(first, last) for first in range(start, end) for last in range(first, end)]
    scored = [(first, last, sum(scores[first : last + 1])) for first, last in spans]
    best = max(scored, key=lambda span: (span[2], span[0] - span[1]), default=(0, 0, 0))
    if best[2] <= 0:
        return []
    side_segments = (
        segments_by_brute_force(scores, *bounds)
        for bounds in [(start, best[0]), (best[1] + 1, end)]
    )
    return [*next(side_segments), best, *next(side_segments)]


@given(st.lists(st.sampled_from([-2, -2, -2, 1, 2, 3, 7]), max_size=30))
def test_maximal_segments_match_brute_force(scores):
    hits = [(position, score) for position, score in enumerate(scores) if score > 0]
    assert maximal_segments(hits, -2) == segments_by_brute_force(scores, 0, len(scores))


@pytest.fixture(scope="module")
def model(spark, odd_documents):
    # "Grobnik" and words starting with "zarg" are synthetic toxic terms.
    def make_text(n: int) -> str:
        return (
            f"{generate_text(n, 30)} grobnik {generate_text(-n, 20)} zarg{n}"
            if n % 6 == 0
            else generate_text(n, 50)
        )

    documents = make_df(spark, [(n, make_text(n)) for n in range(100, 400)])
    labels = [(n, 1, int(n % 6 == 0)) for n in range(100, 400)]
    edge_case_labels = [
        (None, 1, 1),
        (1, 1, 0),
        (4, 1, None),
        (5, 1, 0),
        (5, 1, 0),
        (102, 1, 0),
    ]
    return fit_toxicity(
        odd_documents.unionByName(documents, allowMissingColumns=True),
        make_df(spark, labels + edge_case_labels, LABELS),
    )


def test_finds_all_toxic_passages_in_long_text(spark, model):
    first = "“Grobnik!” baba grobnik,"
    second = "zargling zargon"
    text = f"é {generate_text(1, 20_000)} {first} {generate_text(2, 20_000)}\n{second} {generate_text(3, 500)}"
    (row,) = model.score(make_df(spark, [(1, text)])).collect()
    assert [text[passage.start :][: passage.length] for passage in row.passages] == [
        first,
        second,
    ]
    assert all(0 < passage.p_value < 0.001 for passage in row.passages)
    assert row.score > 0.5


def test_edge_case_scores_depend_only_on_text(model, odd_documents, no_documents):
    scored = model.score(odd_documents)
    assert row_counts(scored, "doc_id", "text") == Counter(EDGE_CASE_DOCUMENTS)
    ((score, num_passages),) = row_counts(scored.selectExpr("score", "size(passages)"))
    assert 0 < score < 0.05 and num_passages == 0
    assert model.score(no_documents).count() == 0


def test_drop_toxic_preserves_clean_rows_and_all_columns(spark, model, odd_documents):
    toxic_documents = make_df(spark, [(4, "grobnik"), (None, "GROBNIK")])
    filtered = model.drop_toxic(
        odd_documents.unionByName(toxic_documents, allowMissingColumns=True), 0.3
    )
    assert filtered.columns == odd_documents.columns
    assert row_counts(filtered) == row_counts(odd_documents)


def test_model_without_training_examples_drops_no_rows(
    spark, odd_documents, no_documents
):
    untrained_model = fit_toxicity(no_documents, make_df(spark, [], LABELS))
    assert untrained_model.drop_toxic(odd_documents, 0.3).count() == len(
        EDGE_CASE_DOCUMENTS
    )


def test_max_examples_caps_collected_rows_with_duplicate_ids(spark, monkeypatch):
    collected = []
    monkeypatch.setattr(
        toxicity, "_fit_probability", lambda rows: collected.extend(rows) or (0, 0)
    )
    documents = make_df(spark, [(1, generate_text(seed, 20)) for seed in range(200)])
    fit_toxicity(documents, make_df(spark, [(1, 1, 0)], LABELS), max_examples=50)
    assert len(collected) == 50


def test_lexicon_includes_rarest_term_of_large_toxic_vocabulary(spark):
    # "Grobnik" and the numbered words are synthetic terms.
    toxic_words = [f"{n:05}zz" for n in range(60_000)]
    clean_text = " ".join(f"ok{n:05}" for n in range(60_000))
    toxic_texts = [" ".join(toxic_words + ["grobnik"] * (n < 15)) for n in range(20)]
    rows = [(text, 1, n % NUM_FOLDS) for n, text in enumerate(toxic_texts)]
    rows += [(clean_text, 0, n % NUM_FOLDS) for n in range(20)]
    lexicon = count_terms(make_df(spark, rows, EXAMPLE_SCHEMA)).lexicon()
    assert (lexicon.scores(pa.array([*toxic_words, "grobnik"])) > 0).all()
    assert len(lexicon.terms) > 240_000


def test_collects_exactly_the_terms_used_by_any_lexicon(spark):
    # "zag" is a synthetic toxic term. The only clean texts that contain it are in fold 0.
    rows = [("ba do zag" + " fi" * (n < 2), 1, n % NUM_FOLDS) for n in range(50)]
    rows += [("ba do zag", 0, 0)] * 100 + [
        ("ba do ku", 0, 1 + n % 4) for n in range(100)
    ]
    counts = count_terms(make_df(spark, rows, EXAMPLE_SCHEMA))
    assert counts.terms.to_pylist() == counts.lexicon(0).terms.to_pylist() == ["zag "]
    assert len(counts.lexicon().terms) == len(counts.lexicon(1).terms) == 0


def test_precision_and_recall_on_holdout_set(spark, large_corpus_dir):
    scores = queries.toxicity_scores(spark, large_corpus_dir).collect()
    labels = dict(read_stored_rows(large_corpus_dir, "labels", "doc_id", "toxic"))
    for row in scores:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in scores if row.held_out
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[0, 1]
    )
    assert confusion_matrix[1, 1] > 0.9 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
