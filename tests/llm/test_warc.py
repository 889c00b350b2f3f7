import gzip
import hashlib
import random
import zlib
from base64 import b32encode
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from fleetgauge.llm import queries
from fleetgauge.llm.warc import read_warc, write_warc
from tests.comparing import assert_same_table, run_sql
from tests.llm.corpora import (
    row_counts,
    make_df,
    generate_text,
    read_stored_rows,
    with_conflicting_columns,
)

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)

# Synthetic pages, a third of which have the same content.
CRAWL_ROWS = [
    (n, f"http://example.com/{n * 37 % 300:03}", generate_text(n if n % 3 else 0, 90))
    for n in range(300)
]


def read_archives(folder: Path) -> dict[str, bytes]:
    return {file.name: file.read_bytes() for file in sorted(folder.glob("*.warc.gz"))}


def test_round_trip_matches_reference_sql_and_payload_digests(spark, corpus_dir):
    records = queries.warc_round_trip(spark, corpus_dir)
    expected = run_sql(queries.PAYLOAD_REVISITS_SQL, corpus_dir)
    assert_same_table(records.select(*expected.column_names), expected)
    assert row_counts(records, "page_id", "payload_digest") == Counter(
        (page_id, b32encode(hashlib.sha1(html.encode()).digest()).decode())
        for page_id, html in read_stored_rows(corpus_dir, "pages", "page_id", "html")
    )


def test_files_are_sorted_size_limited_and_deterministic(spark, tmp_path):
    size_limits = {"file_bytes": 8_000, "shard_bytes": 80_000}
    manifest = write_warc(
        make_df(spark, CRAWL_ROWS, PAGE_SCHEMA), str(tmp_path / "one"), **size_limits
    ).collect()
    write_warc(
        make_df(spark, CRAWL_ROWS[::-1], PAGE_SCHEMA).repartition(5),
        str(tmp_path / "two words"),
        **size_limits,
    )
    files = read_archives(tmp_path / "one")

    assert files == read_archives(tmp_path / "two words")
    assert {row.file: row.sha256 for row in manifest} == {
        name: hashlib.sha256(content).hexdigest() for name, content in files.items()
    }
    assert len({name[:10] for name in files}) == 4 < len(files)
    assert max(map(len, files.values())) <= 8_000
    assert not list((tmp_path / "one").glob("_draft*"))
    lines = gzip.decompress(b"".join(files.values())).decode().split("\r\n")
    urls = [line.split()[1] for line in lines if line.startswith("WARC-Target-URI")]
    assert urls == sorted(url for _, url, _ in CRAWL_ROWS)
    first_member = zlib.decompressobj(31).decompress(next(iter(files.values())))
    assert first_member.count(b"WARC/1.1\r\n") == 1

    records = read_warc(spark, str(tmp_path / "one"))
    (original,) = records.filter("page_id = 0 AND record_type = 'response'").collect()
    assert row_counts(records, "refers_to", "refers_to_record") == {
        (None, None): 201,
        (0, original.record_id): 99,
    }


def test_shard_rolls_over_into_multiple_files_at_default_sizes(spark, tmp_path):
    # Synthetic pages of random hex digits: 14 MB raw, 8 MB compressed.
    random_bytes = random.Random(1).randbytes
    pages = [
        (n, f"http://example.com/{n:03}", random_bytes(25_000).hex())
        for n in range(280)
    ]
    write_warc(make_df(spark, pages, PAGE_SCHEMA), str(tmp_path))
    files = read_archives(tmp_path)

    assert len({name[:10] for name in files}) == 1 and len(files) >= 3
    *full_file_sizes, last_file_size = map(len, files.values())
    assert (
        all(2**21 - 50_000 < size <= 2**21 for size in full_file_sizes)
        and last_file_size <= 2**21
    )
    assert row_counts(read_warc(spark, str(tmp_path)), "page_id", "payload") == Counter(
        (page_id, html.encode()) for page_id, _, html in pages
    )


def test_round_trip_handles_edge_case_pages(spark, tmp_path):
    # One synthetic URL and one synthetic page simulate WARC header injection.
    forged_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\né"
    long_html = generate_text(1, 900_000)
    pages = [
        (3, "u", None),
        (2, None, ""),
        (None, "", "same"),
        (7, "b", "same"),
        (7, "b", "same"),
        (7, "a", "same"),
        (8, "x y\r\nWARC-Type: z", forged_html),
        (9, "u", long_html),
    ]
    write_warc(
        with_conflicting_columns(make_df(spark, pages, PAGE_SCHEMA)), str(tmp_path)
    )
    records = read_warc(spark, str(tmp_path))
    assert len(row_counts(records, "record_id")) == len(pages)
    assert row_counts(
        records, "page_id", "url", "payload", "payload_bytes", "refers_to"
    ) == {
        (3, "u", None, 0, 2): 1,
        (2, None, b"", 0, None): 1,
        (None, None, None, 4, 7): 1,
        (7, "b", None, 4, 7): 2,
        (7, "a", b"same", 4, None): 1,
        (
            8,
            "x%20y%0D%0AWARC-Type:%20z",
            forged_html.encode(),
            len(forged_html) + 1,
            None,
        ): 1,
        (9, "u", long_html.encode(), len(long_html), None): 1,
    }


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = [
        (1, "a", "abc"),
        (2, "b", "abc"),
        (3, "c", "abcd"),
        (4, "d", "abcd"),
        (3, "c", "abcd"),
    ]
    write_warc(make_df(spark, pages, PAGE_SCHEMA), str(tmp_path), min_revisit_bytes=4)
    revisits = read_warc(spark, str(tmp_path)).filter("record_type = 'revisit'")
    assert row_counts(revisits, "page_id", "refers_to") == {(3, 3): 1, (4, 3): 1}


def test_only_committed_and_intact_files_are_read(spark, tmp_path):
    write_warc(make_df(spark, CRAWL_ROWS[:5], PAGE_SCHEMA), str(tmp_path))
    ((name, content),) = read_archives(tmp_path).items()
    (tmp_path / "part-00000-00000-stray.warc.gz").write_bytes(content)
    assert read_warc(spark, str(tmp_path)).count() == 5
    with pytest.raises(FileExistsError):
        write_warc(make_df(spark, CRAWL_ROWS, PAGE_SCHEMA), str(tmp_path))

    # Simulate a corrupted archive.
    (tmp_path / name).write_bytes(
        gzip.compress(gzip.decompress(content).replace(b"200 OK", b"200 NO"))
    )
    with pytest.raises(PythonException, match="is damaged"):
        read_warc(spark, str(tmp_path)).collect()


def test_handles_empty_input(spark, tmp_path):
    assert write_warc(make_df(spark, [], PAGE_SCHEMA), str(tmp_path)).count() == 0
    assert read_warc(spark, str(tmp_path)).count() == 0
