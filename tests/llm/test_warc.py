"""Test that pages round-trip through WARC archives and that only corrupted records are lost."""

import base64
import gzip
import hashlib
import io
import tracemalloc
from itertools import accumulate, pairwise
from pathlib import Path
from random import Random

import pytest

from tests.llm.corpus import (
    sort_rows,
    generate_text,
    save_tables,
    with_conflicting_columns,
)
from tests.support import as_on_a_cluster, assert_matches_sql, collect_rows
from tillroll.llm.queries import archived_pages
from tillroll.llm.warc import list_archives, read_archives, write_archives
from tillroll.llm.warc_records import (
    Gap,
    Record,
    compress_gzip_member,
    serialize_record,
    scan_records,
)


def make_warc_record(record_id, block=None):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": record_id,
        "WARC-Date": "2024-01-01T00:00:00Z",
    }
    return serialize_record(
        fields, generate_text(record_id).encode() if block is None else block
    )


def read(content, limit=1 << 30):
    return list(scan_records(io.BytesIO(content), len(content), limit))


def numbers(entries):
    return [
        (
            int(entry.fields["warc-record-id"])
            if isinstance(entry, Record)
            else entry.problem
        )
        for entry in entries
    ]


def create_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


@pytest.mark.parametrize("gzipped", [True, False])
def test_scan_recovers_intact_records_and_covers_all_bytes_after_random_corruption(
    gzipped,
):
    """The archives are deliberately corrupted by overwriting, deleting or inserting bytes."""
    rng = Random(2)
    members = [
        (
            compress_gzip_member(make_warc_record(record_id), 6)
            if gzipped
            else make_warc_record(record_id)
        )
        for record_id in range(8)
    ]
    content = b"".join(members)
    offsets = [0, *accumulate(map(len, members))]
    for _ in range(400):
        start = rng.randrange(len(content))
        end = start + rng.choice([0, 1, 30, 900])
        noise = rng.choice(
            [b"", b"\x1f\x8b\x08", b"WARC/1.1\r\n", rng.randbytes(20), bytes(9000)]
        )
        corrupted = content[:start] + noise + content[end:]
        entries = read(corrupted)
        assert [0, *(entry.end for entry in entries)] == [
            *(entry.start for entry in entries),
            len(corrupted),
        ]
        blocks = [entry.block for entry in entries if isinstance(entry, Record)]
        intact_ids = [
            record_id
            for record_id, (low, high) in enumerate(pairwise(offsets))
            if high <= start or low >= end
        ]
        assert (
            {generate_text(n).encode() for n in intact_ids}
            <= set(blocks)
            <= {generate_text(n).encode() for n in range(8)}
        )


@pytest.mark.parametrize(
    ("broken", "problem"),
    [
        # Each record is deliberately corrupted.
        (make_warc_record(2, b"abc").replace(b"\nabc", b"\nabd"), "wrong block digest"),
        (
            make_warc_record(2, b"abc").replace(b"Length: 3", b"Length: 2"),
            "wrong block length",
        ),
        (
            make_warc_record(2, b"abc").replace(b"Length: 3", b"Length: 99999"),
            "truncated block",
        ),
        (
            make_warc_record(2, b"abc").replace(b"WARC-Date", b"WARC-Data"),
            "mandatory field missing",
        ),
        (make_warc_record(2).replace(b"WARC-Date:", b"WARC-Type:"), "malformed header"),
        (make_warc_record(2)[:40] + b"\n", "truncated header"),
        (
            compress_gzip_member(make_warc_record(2), 6)[:-8] + bytes(8),
            "corrupt gzip member",
        ),
        (compress_gzip_member(b"no record", 6), "no version line"),
        (
            compress_gzip_member(make_warc_record(2, bytes(1 << 20)), 6),
            "block over the size limit",
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_validation_error(broken, problem):
    entries = read(
        make_warc_record(1) + broken + compress_gzip_member(make_warc_record(3), 1),
        limit=10_000,
    )
    assert numbers(entries) == [1, problem, 3] and entries[1] == Gap(
        len(make_warc_record(1)), len(make_warc_record(1) + broken), problem
    )


def test_reads_gzip_member_exceeding_record_limit_in_bounded_memory():
    blocks = [Random(seed).randbytes(500) * 100 for seed in range(1000)]
    member = compress_gzip_member(
        b"".join(
            make_warc_record(*indexed_block) for indexed_block in enumerate(blocks)
        ),
        1,
    )
    content = member + make_warc_record(1000, b"last")
    expected = [
        *((0, len(member), block) for block in blocks),
        (len(member), len(content), b"last"),
    ]
    tracemalloc.start()
    try:
        for entry, expected_entry in zip(
            scan_records(io.BytesIO(content), len(content), 50_000),
            expected,
            strict=True,
        ):
            assert (
                isinstance(entry, Record)
                and (entry.start, entry.end, entry.block) == expected_entry
            )
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


def test_corruption_in_large_gzip_member_drops_only_affected_records():
    """Deliberately corrupt one record, then the gzip member's checksum."""
    corrupt_record = make_warc_record(2, b"abc" * 900_000).replace(b"\nabc", b"\nabd")
    member = compress_gzip_member(
        make_warc_record(0, bytes(12 << 20))
        + make_warc_record(1)
        + corrupt_record
        + make_warc_record(3),
        1,
    )
    assert numbers(read(member, limit=3 << 20)) == [
        "block over the size limit",
        1,
        "wrong block digest",
        3,
    ]
    assert numbers(read(member[:-8] + bytes(8), limit=3 << 20)) == [
        "corrupt gzip member"
    ]


def test_reads_third_party_archives():
    digest = base64.b32encode(hashlib.sha1(b"hello").digest())
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: 7\r\nWARC-Date: x\r\nNote: folded\r\n  line\r\n"
    third_party_record = (
        header
        + b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
        % digest
    )
    entries = read(
        gzip.compress(
            make_warc_record(1)
            + third_party_record
            + make_warc_record(2, make_warc_record(99))
        )
    )
    assert numbers(entries) == [1, 7, 2] and entries[1].fields["note"] == "folded line"


def test_round_trip_resolves_revisit_records(spark, tmp_path):
    duplicate_html = "é" * 50
    long_html = generate_text(1, words=300_000)
    rows = [
        (page_id, f"http://a.test/{page_id}", duplicate_html)
        for page_id in (7, 3, 3, 12, None)
    ]
    rows += [
        (20, None, None),
        (21, "", ""),
        (22, "http://a.test/\r\nWARC-Type: x é", "x" * 99),
        (23, "u", "x" * 99),
    ]
    rows += [
        (-24, "u", long_html),
        (25, "u", long_html),
        (26, "u", make_warc_record(5).decode()),
        (None, None, None),
    ]
    original_ids = {7: 3, 12: 3, 25: -24}
    expected = [
        (
            key,
            len(body),
            hashlib.sha256(body).hexdigest(),
            "revisit" if key in original_ids else "response",
            original_ids.get(key),
        )
        for key, body in ((key, (html or "").encode()) for key, _, html in rows)
    ]
    folder = save_tables(
        tmp_path, pages=with_conflicting_columns(create_pages_df(spark, rows))
    )
    archived_df = archived_pages(spark, folder)
    assert sort_rows(collect_rows(archived_df)) == sort_rows(expected)
    assert_matches_sql(archived_df, archived_pages, folder)
    with as_on_a_cluster(spark):
        assert sort_rows(collect_rows(archived_pages(spark, folder))) == sort_rows(
            expected
        )


def test_matches_plain_sql_on_sample_data(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    assert_matches_sql(archived_pages(spark, folder), archived_pages, folder)


def test_archives_roll_over_and_remain_readable_after_corruption(spark, tmp_path):
    folder = tmp_path / "crawl 1+1"
    rows = [
        (page_id, f"http://a.test/{page_id}", generate_text(page_id))
        for page_id in range(30)
    ]
    write_archives(create_pages_df(spark, rows), str(folder), archive_bytes=3000)
    files = sorted(folder.glob("*.warc.gz"), key=lambda file: -file.stat().st_size)
    assert len(files) > 2 and all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n") for file in files
    )

    # Copy a file to simulate orphaned output from a lost task, then deliberately corrupt one byte of the original.
    content = bytearray(files[0].read_bytes())
    Path(folder / "lost-attempt.warc.gz").write_bytes(content)
    content[100] ^= 0xFF
    files[0].write_bytes(content)
    entries = read_archives(list_archives(spark, str(folder))).collect()
    [gap] = [entry for entry in entries if entry.record_type == "gap"]
    assert (
        gap.archive.endswith(files[0].name)
        and gap.start == 0
        and gap.problem == "corrupt gzip member"
    )
    recovered_rows = [
        (entry.page_id, entry.url, entry.payload.decode())
        for entry in entries
        if entry is not gap
    ]
    assert len(recovered_rows) == 29 and set(recovered_rows) < set(rows)
    with pytest.raises(FileExistsError):
        write_archives(create_pages_df(spark, rows), str(folder))


def test_falls_back_to_directory_listing_without_manifest(spark, tmp_path):
    (tmp_path / "a b+c").mkdir()
    (tmp_path / "a b+c" / "one.warc").write_bytes(make_warc_record(1))
    (tmp_path / "two.warc.gz").write_bytes(compress_gzip_member(make_warc_record(2), 1))
    assert sorted(
        collect_rows(
            read_archives(list_archives(spark, str(tmp_path))).select("record_id")
        )
    ) == [("1",), ("2",)]


@pytest.mark.parametrize("split_bytes", [1500, 9000])
def test_split_read_matches_sequential_read(spark, tmp_path, split_bytes):
    """The file is deliberately corrupted, and two records contain nested archives that must be treated as payload."""
    nested_records = [make_warc_record(record_id) for record_id in range(100, 108)]
    content = b"".join(
        [
            *(
                compress_gzip_member(make_warc_record(record_id), 6)
                for record_id in range(5)
            ),
            make_warc_record(5, b"".join(nested_records)),
            make_warc_record(6)[:-90],
            bytes(4000),
            compress_gzip_member(
                make_warc_record(
                    7,
                    b"".join(
                        compress_gzip_member(record, 6) for record in nested_records
                    ),
                ),
                0,
            ),
            *(make_warc_record(record_id) for record_id in range(8, 12)),
            make_warc_record(12)[:200],
        ]
    )
    path = tmp_path / "large.warc"
    path.write_bytes(content)
    archives_df = spark.createDataFrame(
        [(str(path), len(content))] * 2 + [(None, 7)], "path string, length long"
    )
    entries_df = read_archives(archives_df, split_bytes=split_bytes)
    actual = sorted(
        collect_rows(
            entries_df.selectExpr(
                "start", "end", "nvl(record_id, problem)", "spark_partition_id()"
            )
        )
    )
    expected = read(content)
    assert [row[:3] for row in actual] == [
        (entry.start, entry.end, str(id_or_problem))
        for entry, id_or_problem in zip(expected, numbers(expected))
    ]
    assert (
        sum(isinstance(entry, Gap) for entry in expected) == 2
        and len({row[3] for row in actual}) > 2
    )


def test_empty_input(spark, tmp_path):
    assert archived_pages(
        spark, save_tables(tmp_path, pages=create_pages_df(spark, []))
    ).isEmpty()
