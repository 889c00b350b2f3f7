"""LLM training data preparation: filtering, deduplication, tokenization, archives and sharding.

Documents are DataFrames with ``doc_id`` and ``text`` columns. All operators treat null text as
empty, process texts in full and return empty output for empty input. Operators that add columns
overwrite input columns with the same names; all others ignore extra columns.
"""

from fleetgauge.plans.shipping import register_pickle_by_value

# Models are pickled with their classes, which also reference helpers outside this subpackage.
register_pickle_by_value("fleetgauge")
