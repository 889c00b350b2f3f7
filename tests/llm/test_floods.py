from collections import Counter

from pyspark.sql.functions import length, struct, upper

from fleetgauge.llm.floods import HeavyHitters
from tests.llm.corpora import row_counts, make_df

ROWS = Counter({(1, "abc"): 500, (None, "abc"): 12, (1, "de"): 16, (2, "x" * 99): 1})


def find_hot_keys(df, limit: int) -> HeavyHitters:
    return HeavyHitters(df, struct("doc_id", "text"), length("text"), limit)


def test_deduplicates_only_hot_keys_and_restores_all_rows(spark):
    hot_keys = find_hot_keys(make_df(spark, list(ROWS.elements())), limit=30)
    assert row_counts(hot_keys.thinned) == {**ROWS, (1, "abc"): 1, (None, "abc"): 1}
    assert hot_keys.volume == 3 + 3 + 16 * 2 + 99

    restored_df = hot_keys.restored(hot_keys.thinned.withColumn("upper", upper("text")))
    assert row_counts(restored_df) == {
        (n, text, text.upper()): count for (n, text), count in ROWS.items()
    }


def test_input_without_hot_keys_is_unchanged(spark, no_documents):
    for df, expected_volume in [(make_df(spark, list(ROWS)), 107), (no_documents, 0)]:
        hot_keys = find_hot_keys(df, limit=30)
        assert hot_keys.thinned is df and hot_keys.restored(df) is df
        assert hot_keys.volume == expected_volume
