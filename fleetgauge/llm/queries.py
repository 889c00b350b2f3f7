"""Queries that run the corpus operators on a data directory's tables with production settings.

Constants ending in ``_SQL`` are DuckDB reference queries for the results that SQL can express.
"""

import os
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from fleetgauge.llm import tables
from fleetgauge.llm.byte_bpe import ByteBpe
from fleetgauge.llm.jaccard_join import similarity_groups
from fleetgauge.llm.license_templates import MENTIONS
from fleetgauge.llm.licenses import scan_licenses
from fleetgauge.llm.neighbours import nearest_neighbours
from fleetgauge.llm.packing import pack_documents
from fleetgauge.llm.resampling import importance_resample
from fleetgauge.llm.rule_ledger import (
    BASE_POLICY,
    apply_policy,
    passes_policy,
    write_ledger,
)
from fleetgauge.llm.sharding import assign_shards
from fleetgauge.llm.toxicity import ToxicityModel, fit_toxicity
from fleetgauge.llm.warc import read_warc, write_warc
from fleetgauge.plans.workspace import new_folder_path

TOXICITY_THRESHOLD = 0.3
EOS_TOKEN_ID = 2
SEQUENCE_LENGTH = 4096


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates linked by a Jaccard similarity of at least 0.75 on 5-word shingles."""
    return similarity_groups(
        tables.read_documents(spark, data_dir), width=5, threshold=0.75
    )


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and whether quality resampling selects it."""
    documents = tables.read_documents(spark, data_dir)
    labels = tables.read_labels(spark, data_dir)
    return importance_resample(documents, labels).decisions


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in 4,096-token training sequences."""
    return packing_list(tables.read_documents(spark, data_dir))


def quality_rule_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, failed rules, and base and current policy results."""
    ledger = write_ledger(
        tables.read_documents(spark, data_dir), new_folder_path(spark, "ledger")
    )
    return apply_policy(ledger).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes_policy(ledger, BASE_POLICY)).alias("base_failed"),
        "kept",
        "failures",
        "failed_rules",
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files and read back each page's record metadata."""
    warc_dir = new_folder_path(spark, "warc")
    write_warc(tables.read_pages(spark, data_dir), warc_dir)
    return read_warc(spark, warc_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "file"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out from training."""
    scored = toxicity_model(spark, data_dir).score(
        tables.read_documents(spark, data_dir)
    )
    return scored.select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document and the positions of short-form mentions."""

    def concat_labels(column: str) -> Column:
        return array_join(sort_array(array_distinct(col(column)["label"])), ",")

    mentions = F.filter("notices", lambda notice: notice["template"] < len(MENTIONS))
    return (
        scan_licenses(tables.read_documents(spark, data_dir))
        .withColumn("mentions", mentions)
        .select(
            "doc_id",
            "n_words",
            size("mentions").cast("bigint").alias("n_base"),
            array_min("mentions.start").alias("first_word"),
            array_max("mentions.start").alias("last_word"),
            concat_labels("mentions").alias("base_labels"),
            concat_labels("notices").alias("labels"),
            coalesce(array_max("notices.score"), lit(0.0)).alias("score"),
        )
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbours by inner product for each vector whose id is divisible by 20."""
    vectors = tables.read_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and checksums of its token ids and decoded text."""
    bpe = ByteBpe.from_file(
        _tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    return bpe.round_trip(tables.read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "octet_length(ids) DIV 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 40 shards of near-equal byte size, co-locating duplicates.

    Shards are balanced by size rather than derived from the id, so ``grown_shard`` (the shard a
    row would move to if one were added) is always null.
    """
    sharded = assign_shards(tables.read_documents(spark, data_dir), shards=40)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labels in ``data_dir``, holding out a quarter for testing."""
    train_labels = tables.read_labels(spark, data_dir).filter(~_is_held_out())
    return fit_toxicity(tables.read_documents(spark, data_dir), train_labels)


def packing_list(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return the pieces from `pack_documents` with their token ids replaced by a checksum."""
    tokenizer_file = _tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = pack_documents(documents, tokenizer_file, EOS_TOKEN_ID, SEQUENCE_LENGTH)
    crc = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", crc, "doc_tokens", "sequence_id", "offset"
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _tokenizer_file(name: str, tokenizer_dir: str | None) -> str:
    if not (tokenizer_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"Pass tokenizer_dir or set TOKENIZER_DIR to the folder of {name}."
        )
    return os.path.join(tokenizer_dir, name)


_LOWERCASE_TEXT_SQL = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)

NEAR_DUPLICATE_GROUPS_SQL = rf"""
WITH RECURSIVE texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, unnest(range(len(words))) AS place
    FROM texts
), shingles AS (
    SELECT DISTINCT doc_id, string_agg(word, ' ') OVER five AS shingle FROM words
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY place = 0 OR place + 5 <= n
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n
    FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL
), links AS (
    SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.n_shingles + y.n_shingles - n)
), reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, b FROM reached JOIN links ON a = other
)
SELECT doc_id, n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY ALL
"""

TEXT_MEASURES_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [l FOR l IN string_split(body, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), windows AS (
    SELECT doc_id, place, word || ' ' || lead(word) OVER w || ' ' || lead(word, 2) OVER w AS three
    FROM words WINDOW w AS (PARTITION BY doc_id ORDER BY place)
), recurring AS (
    SELECT doc_id, place FROM windows WHERE three IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT covered) AS n
    FROM (SELECT doc_id, unnest([place, place + 1, place + 2]) AS covered FROM recurring)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    length(regexp_replace(body, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

PAYLOAD_REVISITS_SQL = """
WITH ranked AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
        row_number() OVER alike > 1 AS revisits, first(page_id) OVER alike AS original
    FROM pages WINDOW alike AS (PARTITION BY coalesce(html, '') ORDER BY page_id NULLS LAST)
)
SELECT page_id, payload_bytes, if(revisits, 'revisit', 'response') AS record_type,
    if(revisits, original, NULL) AS refers_to
FROM ranked
"""

LICENSE_MENTIONS_SQL = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts
), runs AS (
    SELECT doc_id, place, string_agg(word, ' ') OVER four || ' ' AS run FROM words
    WINDOW four AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 3 FOLLOWING)
), mentions AS (
    SELECT doc_id, place, CASE
        WHEN run = 'under the mit license ' THEN 'mit'
        WHEN run = 'apache license version 2 ' THEN 'apache-2'
        WHEN starts_with(run, 'cc by nc ') THEN 'cc-by-nc'
    END AS licence
    FROM runs WHERE licence IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base,
    min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT licence, ',' ORDER BY licence), '') AS base_labels
FROM texts LEFT JOIN mentions USING (doc_id) GROUP BY doc_id, n_words
"""
