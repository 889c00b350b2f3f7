"""Record exports for use outside Spark. Each writes to a new directory and reads the data back."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get_json_object

from fleetgauge.operators.browse import (
    browse,
    select_browse_columns,
    response_parts,
    search,
    sort_with_row_number,
)
from fleetgauge.plans.ordering import MAX_BUCKETS, ROWS_PER_BUCKET
from fleetgauge.plans.workspace import store
from fleetgauge.schema import BROWSE_COLUMNS
from fleetgauge.sources import exports


def export_records_json(
    records: DataFrame, path: str, compression: str = "gzip"
) -> DataFrame:
    """Write the records as JSON Lines and return each line as ``json`` with its ``id``.

    Lines consist mostly of field names and nulls, so the files are compressed unless
    ``compression`` is ``"none"``.
    """
    exports.write_json_lines(select_browse_columns(records), path, compression)
    return records.sparkSession.read.text(path).select(
        get_json_object("value", "$.id").cast("bigint").alias("id"),
        col("value").alias("json"),
    )


def export_search(
    records: DataFrame,
    path: str,
    term: str | None,
    order_by: str,
    descending: bool = False,
) -> DataFrame:
    """Write all search results as CSV files, globally sorted when read in filename order."""
    # Row numbering scans its input several times, so materialize the search results once.
    matched_df = store(search(records, term), "matches") if term else records
    spark = records.sparkSession
    num_rows = matched_df.count()
    num_files = max(spark.sparkContext.defaultParallelism, num_rows // ROWS_PER_BUCKET)
    numbered_df = sort_with_row_number(
        matched_df, order_by, descending, num_rows, min(num_files, MAX_BUCKETS)
    )
    numbered_df = numbered_df.select("row_num", *BROWSE_COLUMNS)
    exports.write_csv(numbered_df, path)
    return exports.read_csv(spark, path, numbered_df.schema)


def export_response(
    records: DataFrame,
    path: str,
    term: str | None,
    order_by: str,
    descending: bool,
    start: int,
    length: int,
    draw: int | None = None,
) -> DataFrame:
    """Write the response to a browse request as JSON and return its rows.

    Concatenating the files in filename order yields a single JSON document.
    """
    page_df = store(
        browse(records, term, order_by, descending, start, length), "answer"
    )
    response_parts(page_df.orderBy("row_num"), start, length, draw).write.text(path)
    return page_df
