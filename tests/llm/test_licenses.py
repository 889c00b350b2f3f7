import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetgauge.llm import queries
from fleetgauge.llm.license_templates import TEMPLATES, Template
from fleetgauge.llm.licenses import scan_licenses
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    EDGE_CASE_DOCUMENTS,
    row_counts,
    make_df,
    generate_text,
    table,
)


def assert_mentions_match_their_sql(spark, data_dir: str) -> None:
    expected = run_sql(queries.LICENSE_MENTIONS_SQL, data_dir)
    assert_same_table(
        queries.license_notices(spark, data_dir).select(*expected.column_names),
        expected,
    )


def scan_notices(spark, texts: list[str], templates=TEMPLATES) -> list[list]:
    scanned_df = scan_licenses(make_df(spark, list(enumerate(texts))), templates)
    return [row.notices for row in sorted(scanned_df.collect())]


def test_corpus_mentions_match_reference_sql(spark, corpus_dir):
    assert_mentions_match_their_sql(spark, corpus_dir)


def test_mentions_among_near_matches_match_reference_sql(spark, tmp_path):
    rng = random.Random(5)
    fragments = "cc|CC BY|by nc|nc|ncé|under the|MIT|MİT|license|Apache License|version 2|2".split(
        "|"
    )
    texts = [
        "".join(
            rng.choice(fragments) + rng.choice("  -_\n\xa0")
            for _ in range(rng.randrange(90))
        )
        for _ in range(300)
    ]
    pq.write_table(
        table(list(enumerate([*texts, None, "cc by nc " * 5_000]))),
        tmp_path / "documents.parquet",
    )
    assert_mentions_match_their_sql(spark, str(tmp_path))


def test_each_template_matches_its_own_notice(spark):
    texts = [
        f"{generate_text(1, 7)} {re.sub('[{}]', '', template.text)} end"
        for template in TEMPLATES
    ]
    for index, notices in enumerate(scan_notices(spark, texts)):
        assert (7, index, TEMPLATES[index].label, 1.0) in notices
        assert {notice.label for notice in notices} == {TEMPLATES[index].label}


def test_key_phrases_are_required_and_other_words_only_affect_score(spark):
    # This license is fictional and used only for this test.
    template = Template(
        "own", "you may {copy this widget} at any time {without paying us}"
    )
    exact, reworded, truncated, missing_phrase, distant_phrases = scan_notices(
        spark,
        [
            "You may copy this widget at any time without paying us.",
            "We can copy this widget now and then or later, without paying us",
            "Copy this widget at any time without paying us",
            "you may copy this widget at any time without telling us",
            f"you may copy this widget {generate_text(1, 20)} without paying us",
        ],
        [template],
    )
    assert exact == [(0, 0, "own", 1.0)]
    assert 0 < reworded[0].score < truncated[0].score < 1
    assert truncated[0].start == 0
    assert missing_phrase == distant_phrases == []


def test_query_adds_labels_to_mentions(spark, tmp_path):
    text = "All rights reserved. CC BY-NC 4.0 or the GNU General Public License, version 3."
    pq.write_table(
        table([(1, text), (2, "no licence")]), tmp_path / "documents.parquet"
    )
    notices_df = queries.license_notices(spark, str(tmp_path))
    assert set(row_counts(notices_df, "base_labels", "labels", "score")) == {
        ("cc-by-nc", "all-rights-reserved,cc-by-nc,gpl-3", 1.0),
        ("", "", 0.0),
    }


def test_handles_edge_cases_without_python_udfs_or_shuffle(
    odd_documents, no_documents, capsys
):
    scanned_df = scan_licenses(odd_documents)
    scanned_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
    assert row_counts(
        scanned_df.selectExpr("doc_id", "n_words", "size(notices)")
    ) == Counter(
        (doc_id, len(re.findall(r"[0-9A-Za-z\x80-\U0010ffff]+", text or "")), 0)
        for doc_id, text in EDGE_CASE_DOCUMENTS
    )
    assert scan_licenses(no_documents).count() == 0
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(no_documents, [Template("own", "no braces")])
