"""Test that WARC archives round-trip and that corruption loses only the affected records."""

import gzip
import random
import zlib
from pathlib import Path

import pytest

from shelfwise.llm import warc
from shelfwise.llm.warc_format import (
    Gap,
    Record,
    format_record,
    gzip_member,
    recover_records,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import to_multiset, create_df

PAGES_SCHEMA = "page_id long, url string, html string"


def record(number):
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:{number}>",
        "WARC-Date": "2024",
    }
    return format_record(
        fields, b"not a start: WARC/1.1\r\n\x1f\x8b\x08\r\n\r\n%d" % number * 9
    )


# Synthetic corruption scenarios.
CORRUPTIONS = {
    "flipped byte": lambda data: data[:-20] + bytes([data[-20] ^ 1]) + data[-19:],
    "cut short": lambda data: data[:-30],
    "cut in the header": lambda data: data[:40],
    "lost start": lambda data: data[3:],
    "noise": lambda data: random.Random(9).randbytes(300),
}


@pytest.mark.parametrize("zipped", [False, True], ids=["plain", "gzip"])
@pytest.mark.parametrize("damage", CORRUPTIONS)
@pytest.mark.parametrize("victim", [0, 2, 4])
def test_skips_only_corrupt_record_and_reports_its_byte_range(zipped, damage, victim):
    chunks = [gzip_member(record(i), 6) if zipped else record(i) for i in range(5)]
    chunks[victim] = CORRUPTIONS[damage](chunks[victim])
    actual = list(recover_records(b"".join(chunks)))
    assert [type(item) for item in actual] == [
        Gap if i == victim else Record for i in range(5)
    ]
    assert [item.end - item.start for item in actual] == list(map(len, chunks))
    recovered_ids = [
        item.fields["warc-record-id"] for item in actual if isinstance(item, Record)
    ]
    assert recovered_ids == [f"<urn:{i}>" for i in range(5) if i != victim]


def test_parses_gzip_member_with_multiple_records_and_folded_headers():
    folded = record(2).replace(b"WARC-Date: 2024", b"WARC-Date: 2024\r\n\tor so")
    first, gap, last = recover_records(gzip.compress(record(1) + b"junk" + folded))
    assert (first.fields["warc-date"], last.fields["warc-date"]) == (
        "2024",
        "2024 or so",
    )
    assert gap.reason == "no version line"


@pytest.mark.parametrize("level", [0, 6], ids=["stored", "compressed"])
def test_recovers_complete_records_from_truncated_gzip_member(level):
    compressor = zlib.compressobj(level, wbits=31)
    # Simulate truncation within the fourth record.
    data = compressor.compress(
        b"".join(map(record, range(4)))[:-30]
    ) + compressor.flush(zlib.Z_SYNC_FLUSH)
    *recovered, gap = recover_records(data)
    assert [item.fields["warc-record-id"] for item in recovered] == [
        f"<urn:{i}>" for i in range(3)
    ]
    assert gap == (0, len(data), "truncated gzip member")


def test_round_trip_restores_every_payload(spark, folder):
    large = "é" * 500
    small = "x" * 999
    huge = "long page " * 1_800_000
    rows = [
        (1, "a", large),
        (7, "b c\r\n", large),
        (None, None, large),
        (1, "a", large),
    ]
    rows += [
        (3, "d", small),
        (4, "e", small),
        (5, "f", None),
        (6, "g", ""),
        (8, "h", huge),
    ]
    rows += [(9, "i", "\r\n\r\nWARC/1.1\r\n\x00")]
    warc.write_archives(
        with_conflicting_columns(create_df(spark, PAGES_SCHEMA, rows)),
        folder,
        records_per_file=2,
    )
    actual = warc.read_archives(folder).collect()
    assert to_multiset(
        (row.page_id, bytes(row.payload), row.payload_bytes) for row in actual
    ) == to_multiset(
        (page_id, (html or "").encode(), len((html or "").encode()))
        for page_id, _, html in rows
    )
    revisits = [
        (row.page_id, row.refers_to) for row in actual if row.record_type == "revisit"
    ]
    assert to_multiset(revisits) == to_multiset([(1, 7), (1, 7), (None, 7)])
    assert {row.url for row in actual if row.page_id == 7} == {"b%20c%0D%0A"}
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in Path(folder.path).glob("*.warc.gz")
    ]
    assert sum(data.count(large.encode()) for data in decompressed) == 1


def test_gaps_are_quarantined_and_later_records_recovered(spark, folder, tmp_path):
    rows = [(3, "u", "x" * 1000), (2, "u", "x" * 1000), (1, "u", "other")]
    warc.write_archives(
        create_df(spark, PAGES_SCHEMA, rows).coalesce(1), folder / "whole"
    )
    (archive,) = Path(folder.path).glob("whole/*.warc.gz")
    data = bytearray(archive.read_bytes())
    (target_record,) = (
        item
        for item in recover_records(bytes(data))
        if item.fields["warc-page-id"] == "3"
    )
    # Simulate corruption by flipping one byte.
    data[target_record.start + 50] ^= 0xFF
    Path(folder.path, "damaged.warc.gz").write_bytes(data)

    recovered_df = warc.read_archives(folder / "damaged.warc.gz", folder / "quarantine")
    assert to_multiset(recovered_df.select("page_id", "payload_bytes")) == to_multiset(
        [(2, None), (1, 5)]
    )
    gaps = (folder / "quarantine").read().drop("file").collect()
    assert gaps == [
        (
            target_record.start,
            target_record.end - target_record.start,
            "corrupt gzip member",
        )
    ]


def test_empty_input_returns_no_records(spark, folder):
    warc.write_archives(create_df(spark, PAGES_SCHEMA, []), folder)
    assert warc.read_archives(folder).collect() == []
