"""Build training sequences from raw documents: filter by toxicity and quality, deduplicate, pack.

Each stage consumes the output of the previous one. Filter stages preserve all input columns,
regardless of their names. Null text is treated as empty, null ids are passed through, and empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.llm import queries, tables
from fleetgauge.llm.jaccard_join import drop_near_duplicates
from fleetgauge.llm.resampling import importance_resample
from fleetgauge.plans.workspace import store


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged by the dataset's toxicity model.

    Empty texts are kept. Duplicates are either all kept or all dropped.
    """
    return queries.toxicity_model(spark, sf_dir).drop_toxic(
        docs, queries.TOXICITY_THRESHOLD
    )


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Importance-resample towards the documents labelled as high quality.

    The sample size is the estimated number of high-quality documents. Empty texts get a neutral
    weight, and duplicate rows are kept or dropped together. Without labels, all rows are kept.
    """
    return importance_resample(docs, tables.read_labels(spark, sf_dir)).select(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the lowest id per near-duplicate group, plus all texts with no words."""
    return drop_near_duplicates(docs, width=5, threshold=0.75)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the segments of the packed training sequences.

    Every row is packed; an empty document contributes only its end-of-document token.
    """
    return queries.packing_list(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_poor),
    ("near_duplicates", drop_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run `STAGES` on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = tables.read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs
