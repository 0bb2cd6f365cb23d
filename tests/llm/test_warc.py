"""Test that WARC archives are complete, sorted and byte-for-byte reproducible."""

import base64
import gzip
import hashlib
import zlib
from collections import Counter

import pytest

from freightlake.llm import queries
from freightlake.llm.warc import read_archive, resolve_revisits, write_archive
from freightlake.llm.warc_format import decode_records
from tests.llm.corpus import (
    to_multiset,
    generate_text,
    read_stored_rows,
    with_clashing_columns,
)

PAGES_SCHEMA = "page_id long, url string, html string"
SAMPLE_PAGES = [
    (n, f"https://{n * 7 % 13}.example/{n}", generate_text(n % 90)) for n in range(120)
]


def read_warc_files(archive_dir):
    return {
        path.name: path.read_bytes() for path in sorted(archive_dir.glob("*.warc.gz"))
    }


def expected_records(pages):
    min_page_id_by_html = {
        html or "": page_id for page_id, html in sorted(pages, reverse=True)
    }
    for page_id, html in pages:
        payload = (html or "").encode()
        original_id = min_page_id_by_html[html or ""]
        type_and_reference = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        yield page_id, len(payload), digest, *type_and_reference


def test_supplied_pages_round_trip(spark, supplied_data):
    pages = read_stored_rows(supplied_data(0.01), "pages", "page_id", "html")
    actual = to_multiset(queries.warc_round_trip(spark, supplied_data(0.01)))
    assert actual == Counter(expected_records(pages))


def test_revisits_refer_to_min_page_id_with_skewed_payloads(
    spark, tmp_path, tiny_slices
):
    payloads = [None, "", "hot", "hot", "hot"] * 8
    pages = [(n, f"https://example/{-n}", html) for n, html in enumerate(payloads)]
    spark.createDataFrame(pages, PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = expected_records([(page_id, html) for page_id, _, html in pages])
    assert to_multiset(queries.warc_round_trip(spark, str(tmp_path))) == Counter(
        expected
    )


def test_edge_case_pages_round_trip(spark, tmp_path):
    # The URL and payload that mimic WARC record headers are synthetic test data.
    injected_headers = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = "é😀" * 600_000
    pages = [
        (-1, None, None),
        (0, "http://x/é\r\nWARC-Type: revisit", injected_headers),
        (2, "u", large_html),
    ]
    pages += [(3, "a", "same"), (3, "a", "same"), (3, "b", "same"), (3, "a", "other")]
    pages += [(None, "a", "same")]
    archive_dir = str(tmp_path / "an archive")
    write_archive(
        with_clashing_columns(spark.createDataFrame(pages, PAGES_SCHEMA)), archive_dir
    )
    assert to_multiset(
        read_archive(spark, archive_dir), "page_id", "url", "payload"
    ) == Counter(
        [
            (-1, "about:blank", b""),
            (0, "http://x/%C3%A9%0D%0AWARC-Type:%20revisit", injected_headers.encode()),
            (2, "u", large_html.encode()),
            (3, "a", b"same"),
            (3, "b", None),
            (3, "a", b"other"),
            (None, "a", b"same"),
        ]
    )


def test_files_are_sorted_size_limited_reproducible_and_in_manifest(spark, tmp_path):
    pages_df = spark.createDataFrame(SAMPLE_PAGES, PAGES_SCHEMA)
    for name, input_df in {
        "one": pages_df.coalesce(1),
        "two": pages_df.repartition(5),
    }.items():
        manifest_df = write_archive(
            input_df, str(tmp_path / name), shards=3, max_file_bytes=5000
        )
    files = read_warc_files(tmp_path / "two")
    assert files == read_warc_files(tmp_path / "one")
    assert to_multiset(manifest_df, "file", "bytes", "sha256") == Counter(
        (name, len(content), hashlib.sha256(content).hexdigest())
        for name, content in files.items()
    )
    assert len(to_multiset(manifest_df, "shard")) == 3 < len(files)
    assert max(map(len, files.values())) <= 5000
    assert not list((tmp_path / "two" / "_open").iterdir())

    urls = []
    for name in files:
        with (tmp_path / "two" / name).open("rb") as file:
            urls += [headers["WARC-Target-URI"] for headers, _ in decode_records(file)]
    assert urls == sorted(url for _, url, _ in SAMPLE_PAGES)
    first_member = zlib.decompressobj(wbits=31).decompress(next(iter(files.values())))
    assert first_member.count(b"WARC/1.1\r\n") == 1


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(spark, tmp_path):
    pages = [(1, "a", "tiny"), (2, "b", "tiny"), (3, "c", "larger"), (4, "d", "larger")]
    write_archive(
        spark.createDataFrame(pages, PAGES_SCHEMA), str(tmp_path), min_revisit_bytes=6
    )
    records_df = resolve_revisits(read_archive(spark, str(tmp_path)))
    assert dict(to_multiset(records_df, "page_id", "refers_to").keys()) == {
        1: None,
        2: None,
        3: None,
        4: 3,
    }


def test_archive_is_committed_only_when_manifest_exists(spark, tmp_path):
    pages_df = spark.createDataFrame(SAMPLE_PAGES, PAGES_SCHEMA)
    write_archive(pages_df, str(tmp_path), shards=2)
    with pytest.raises(FileExistsError):
        write_archive(pages_df, str(tmp_path), shards=2)

    # Simulate a crash just before the commit, leaving an orphan file that no manifest will list.
    (tmp_path / "manifest").rename(tmp_path / "_unfinished")
    (tmp_path / "stray.warc.gz").write_bytes(b"cut off")
    files_before_retry = read_warc_files(tmp_path)
    write_archive(pages_df, str(tmp_path), shards=2)
    assert read_warc_files(tmp_path) == files_before_retry
    assert read_archive(spark, str(tmp_path)).count() == len(SAMPLE_PAGES)


@pytest.mark.parametrize(
    ("written", "changed", "witness"),
    [(b"true", b"fake", "its headers"), (b"Page-ID: 1", b"Page-ID: 2", "the manifest")],
)
def test_detects_corrupted_payload_or_header(
    spark, tmp_path, written, changed, witness
):
    write_archive(
        spark.createDataFrame([(1, "a", "true words")], PAGES_SCHEMA), str(tmp_path)
    )
    (warc_path,) = tmp_path.glob("*.warc.gz")
    # Deliberately corrupt the file for this test.
    warc_path.write_bytes(
        gzip.compress(gzip.decompress(warc_path.read_bytes()).replace(written, changed))
    )
    with pytest.raises(Exception, match=f"does not match {witness}"):
        read_archive(spark, str(tmp_path)).collect()
