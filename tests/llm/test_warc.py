import hashlib
import zlib
from types import SimpleNamespace

import pytest
from pyspark.errors import PythonException

from tallyhouse.llm import warc
from tallyhouse.llm.cross_checks import ARCHIVED_PAGES
from tallyhouse.llm.queries import archived_pages
from tallyhouse.llm.warc import read_archives, write_archives
from tests.llm.corpus import assert_matches_statement, generate_words, text

PAGES = [
    (
        page_id,
        f"https://example.org/{page_id}",
        text(generate_words(page_id % 150, 200)),
    )
    for page_id in range(200)
]
SMALL_SIZE_LIMITS = {"shard_bytes": 100_000, "file_bytes": 20_000}


def make_pages_df(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def read_file_contents(directory):
    return {
        path.name: path.read_bytes() for path in directory.iterdir() if path.is_file()
    }


def test_output_is_sorted_rolled_over_and_independent_of_input_partitioning(
    spark, tmp_path
):
    manifest = write_archives(
        make_pages_df(spark, PAGES), f"{tmp_path}/one", **SMALL_SIZE_LIMITS
    ).collect()
    write_archives(
        make_pages_df(spark, PAGES[::-1]).repartition(3),
        f"{tmp_path}/the other",
        **SMALL_SIZE_LIMITS,
    )
    files = read_file_contents(tmp_path / "one")
    assert files == read_file_contents(tmp_path / "the other")
    assert {(entry.file, entry.bytes, entry.sha256) for entry in manifest} == {
        (name, len(data), hashlib.sha256(data).hexdigest())
        for name, data in files.items()
    }
    assert (
        max(map(len, files.values())) <= 20_000 and "pages-00001-00001.warc.gz" in files
    )

    records = sorted(
        read_archives(spark, f"{tmp_path}/the other").collect(),
        key=lambda record: record.file,
    )
    assert [record.page_id for record in records] == list(range(200))
    assert [record.payload.decode() for record in records[:150]] == [
        html for *_, html in PAGES[:150]
    ]
    assert [(record.refers_to, record.payload) for record in records[150:]] == [
        (n, None) for n in range(50)
    ]


def test_each_record_is_a_gzip_member_and_revisits_reference_original_response(
    spark, tmp_path
):
    write_archives(
        make_pages_df(
            spark, [(2, "http://b.example", "é"), (1, "http://a.example", "é")]
        ),
        str(tmp_path),
    )
    (remaining,), headers = read_file_contents(tmp_path).values(), []
    while remaining:
        decompressor = zlib.decompressobj(31)
        header, block = decompressor.decompress(remaining).split(b"\r\n\r\n", 1)
        version, *fields = header.decode().split("\r\n")
        headers.append(dict(field.split(": ", 1) for field in fields))
        assert (
            version == "WARC/1.1"
            and len(block) == int(headers[-1]["Content-Length"]) + 4
        )
        remaining = decompressor.unused_data
    assert [header["WARC-Type"] for header in headers] == [
        "warcinfo",
        "response",
        "revisit",
    ]
    assert headers[2]["WARC-Refers-To"] == headers[1]["WARC-Record-ID"]


def test_writes_and_reads_edge_case_rows(spark, tmp_path):
    # One payload and one URL mimic WARC record syntax to test for header injection.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n\0"
    long_html = "ü" * 3_000_000
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "n", ""),
        (3, "x\r\nWARC-Type: y", warc_like_html),
        (4, "l", long_html),
    ]
    rows += [(5, "b", "tie"), (5, "a", "tie"), (6, "r", "again"), (6, "r", "again")]
    name_collision_df = make_pages_df(spark, rows).selectExpr(
        "*", "1 AS payload", "2 AS digest", "3 AS shard", "4 AS original"
    )
    write_archives(name_collision_df, str(tmp_path), file_bytes=1)
    records = read_archives(spark, str(tmp_path)).collect()
    assert len({record.record_id for record in records}) == len(rows)
    assert {
        (row.page_id, row.url, row.refers_to, row.payload_bytes, row.payload)
        for row in records
    } == {
        (1, None, None, 0, b""),
        (2, "", 1, 0, None),
        (None, "n", 1, 0, None),
        (
            3,
            "x%0D%0AWARC-Type:%20y",
            None,
            len(warc_like_html),
            warc_like_html.encode(),
        ),
        (4, "l", None, 6_000_000, long_html.encode()),
        (5, "a", None, 3, b"tie"),
        (5, "b", 5, 3, None),
        (6, "r", None, 5, b"again"),
        (6, "r", 6, 5, None),
    }


def test_payloads_below_revisit_threshold_are_not_deduplicated(spark, tmp_path):
    rows = [
        (page_id, "u", html) for page_id, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_archives(make_pages_df(spark, rows), str(tmp_path), revisit_from_bytes=3)
    assert [
        record.refers_to for record in read_archives(spark, str(tmp_path)).collect()
    ] == [None, None, None, 2]


def test_empty_input_writes_empty_archive_that_cannot_be_overwritten(spark, tmp_path):
    assert (
        write_archives(make_pages_df(spark, []), str(tmp_path)).count()
        == read_archives(spark, str(tmp_path)).count()
        == 0
    )
    with pytest.raises(FileExistsError):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))


def test_incomplete_write_is_unreadable_and_can_be_retried(spark, tmp_path):
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), **SMALL_SIZE_LIMITS)
    files = read_file_contents(tmp_path)
    # Simulate losing an executor partway through a file, followed by a job failure.
    (tmp_path / "manifest" / "_SUCCESS").unlink()
    (tmp_path / min(files)).rename(tmp_path / f"_{min(files)}.open")
    with pytest.raises(FileNotFoundError):
        read_archives(spark, str(tmp_path))
    write_archives(make_pages_df(spark, PAGES), str(tmp_path), **SMALL_SIZE_LIMITS)
    assert read_file_contents(tmp_path) == files | {
        f"_{min(files)}.open": files[min(files)]
    }
    assert read_archives(spark, str(tmp_path)).count() == len(PAGES)


def test_existing_file_with_different_content_is_not_overwritten(spark, tmp_path):
    (tmp_path / "pages-00000-00000.warc.gz").write_bytes(b"keep me")
    with pytest.raises(Exception, match="with other records"):
        write_archives(make_pages_df(spark, PAGES), str(tmp_path))
    assert list(read_file_contents(tmp_path).values()) == [b"keep me"]


def test_reading_truncated_file_raises(spark, tmp_path):
    path = (
        tmp_path
        / write_archives(make_pages_df(spark, PAGES), str(tmp_path)).first().file
    )
    path.write_bytes(path.read_bytes()[:-9])
    with pytest.raises(PythonException, match="that the manifest lists"):
        read_archives(spark, str(tmp_path)).collect()


def test_archived_pages_match_reference_sql(spark, medium_dir):
    assert_matches_statement(
        archived_pages(spark, medium_dir), medium_dir, ARCHIVED_PAGES
    )


def test_directory_name_is_not_treated_as_glob_pattern(spark, tmp_path):
    output_dir = f"{tmp_path}/crawl [1] 100%"
    assert write_archives(make_pages_df(spark, PAGES[:3]), output_dir).count() == 1
    assert [
        record.page_id for record in read_archives(spark, output_dir).collect()
    ] == [0, 1, 2]


@pytest.mark.parametrize(
    ("in_spark", "in_pyarrow"),
    [
        ("s3a://bucket/crawl 1", "s3://bucket/crawl%201"),
        ("hdfs://name:8020/5%?", "hdfs://name:8020/5%25%3F"),
    ],
)
def test_remote_paths_are_converted_to_pyarrow_uris(monkeypatch, in_spark, in_pyarrow):
    monkeypatch.setattr(
        warc, "fs", SimpleNamespace(FileSystem=SimpleNamespace(from_uri=str))
    )
    assert warc._resolve_filesystem(in_spark) == in_pyarrow
