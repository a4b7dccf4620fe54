import gzip
import hashlib
import zlib

import pytest

from tests.helpers import collect_by_key, collect_sorted_tuples
from tickwright.llm import archive_records as records
from tickwright.llm import web_archives
from tickwright.llm.web_archives import convert_arc, get_http_header, read_warc
from tickwright.sources import scratch

# All archives here are synthetic. This payload mimics record headers and is not valid UTF-8.
ADVERSARIAL_PAYLOAD = (
    b"\n\nhttp://x/ 1.1.1.1 19990101000000 text/html 5\nWARC/1.1\r\n\r\n\xff\x00" * 30
)


def make_arc_record(
    url: str, block: bytes, version: int = 1, date: str = "19961104142103"
) -> bytes:
    v2_fields = " 200 - - 0 a.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} text/html{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_version_block(version: int) -> bytes:
    return make_arc_record(
        "filedesc://a.arc", f"{version} 0 Test\nURL and so on\n".encode(), version
    )


def make_http_response(payload: bytes, rank: int = 0) -> bytes:
    return f"HTTP/1.0 200 OK\r\nRank: {rank}\r\n\r\n".encode() + payload


@pytest.mark.parametrize("version", [1, 2])
@pytest.mark.parametrize("pack", [bytes, gzip.compress], ids=["plain", "gzip"])
def test_arc_records_are_parsed_by_declared_length(version, pack):
    raw_records = [
        make_version_block(version),
        make_arc_record(
            "http://a.test/with space", make_http_response(ADVERSARIAL_PAYLOAD), version
        ),
        make_arc_record("ftp://a.test/file", b"", version, date="199611041421"),
    ]
    metadata, response, resource = records.read_arc_records(
        b"".join(map(pack, raw_records)), "a.arc"
    )
    assert [r.record_type for r in (metadata, response, resource)] == [
        "metadata",
        "response",
        "resource",
    ]
    assert (response.url, response.offset) == (
        "http://a.test/with%20space",
        len(raw_records[0]),
    )
    assert (response.payload, response.date) == (
        ADVERSARIAL_PAYLOAD,
        "1996-11-04T14:21:03Z",
    )
    assert (resource.payload, resource.date) == (b"", "1996-11-04T14:21:00Z")
    assert len({metadata.record_id, response.record_id, resource.record_id}) == 3

    (warc_record,) = records.read_warc_records(pack(records.to_warc_record(response)))
    assert (warc_record.payload, warc_record.headers["warc-ip-address"]) == (
        ADVERSARIAL_PAYLOAD,
        "192.0.2.1",
    )
    digest = records.parse_sha1_digest(warc_record.headers["warc-payload-digest"])
    assert digest == hashlib.sha1(ADVERSARIAL_PAYLOAD).hexdigest()


def test_corrupt_records_are_reported_without_losing_valid_records():
    def get_errors(parsed_records) -> list:
        return [getattr(record, "error", None) for record in parsed_records]

    valid_record = make_arc_record("http://a.test/", make_http_response(b"fine"))
    invalid_date_record = make_arc_record(
        "http://a.test/", b"lost", date="19961399000000"
    )
    content = (
        valid_record
        + invalid_date_record
        + valid_record
        + b"http://a.test/ 0 19961104142103 x 999999999999999\nshort"
    )
    assert get_errors(records.read_arc_records(content, "")) == [
        None,
        "bad header",
        None,
        "truncated",
    ]
    truncated_gzip = gzip.compress(valid_record) + gzip.compress(valid_record)[:20]
    assert get_errors(records.read_arc_records(truncated_gzip, "")) == [
        None,
        "bad compression",
    ]

    warc = records.to_warc_record(next(records.read_arc_records(valid_record, "")))
    content = warc.replace(b"fine", b"fire") + b"junk\nmore\n" + warc + warc[:-8]
    expected_errors = ["wrong digest", "bad header", None, "truncated"]
    assert get_errors(records.read_warc_records(content)) == expected_errors


@pytest.mark.parametrize("by_rank, broadcast", [(False, 2**20), (True, 0)])
def test_large_payloads_are_deduplicated(
    spark, tmp_path, monkeypatch, by_rank, broadcast
):
    monkeypatch.setattr(scratch, "MAX_BROADCAST_BYTES", broadcast)
    payloads = [ADVERSARIAL_PAYLOAD[:1000], ADVERSARIAL_PAYLOAD[:999], b""] * 3 + [
        b"\x01" * (17 << 20)
    ]
    (tmp_path / "arc").mkdir()
    for version in (1, 2):
        captures = [
            make_arc_record(
                f"http://a.test/{n}",
                make_http_response(payload, n),
                version,
                f"200{n}0101000000",
            )
            for n, payload in enumerate(payloads)
        ]
        content = make_version_block(version) + b"".join(captures[version - 1 :: 2])
        (tmp_path / "arc" / f"{version}.arc.gz").write_bytes(
            gzip.compress(content + b"junk", 1)
        )
    (tmp_path / "arc" / "empty.arc").touch()

    rank = get_http_header("rank").cast("int")
    arc_dir = str(tmp_path / "arc")
    warc_dir = str(tmp_path / "warc")
    index_df = convert_arc(
        spark, arc_dir, warc_dir, preference=rank if by_rank else None
    )
    assert (
        collect_sorted_tuples(index_df.filter("error IS NOT NULL"), "error")
        == [("bad header",)] * 2
    )

    warc_df = read_warc(spark, warc_dir).filter(
        "record_type IS DISTINCT FROM 'metadata'"
    )
    rows_by_rank = collect_by_key(warc_df.withColumn("rank", rank), "rank")
    original_rank = 6 if by_rank else 0
    for n, payload in enumerate(payloads):
        actual = (
            rows_by_rank[n].record_type,
            rows_by_rank[n].refers_to,
            rows_by_rank[n].payload,
        )
        if n in {0, 3, 6} - {original_rank}:
            assert actual == ("revisit", rows_by_rank[original_rank].record_id, b"")
        else:
            assert actual == ("response", None, payload)
        assert rows_by_rank[n].payload_digest == hashlib.sha1(payload).hexdigest()

    for file in (tmp_path / "warc").glob("part-*"):
        first_member = zlib.decompressobj(31).decompress(file.read_bytes())
        assert file.name.endswith(".warc.gz")
        assert len(list(records.read_warc_records(first_member))) == bool(
            file.stat().st_size
        )


def test_tied_duplicates_keep_exactly_one_original(spark, tmp_path):
    (tmp_path / "a.arc").write_bytes(
        make_arc_record("http://a.test/", make_http_response(ADVERSARIAL_PAYLOAD)) * 3
    )
    convert_arc(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"))
    record_types = collect_sorted_tuples(
        read_warc(spark, str(tmp_path / "warc")), "record_type"
    )
    assert record_types == [("response",), ("revisit",), ("revisit",)]


def test_empty_directory_produces_empty_archive(spark, tmp_path):
    (tmp_path / "arc").mkdir()
    assert (
        convert_arc(spark, str(tmp_path / "arc"), str(tmp_path / "warc")).collect()
        == []
    )
    assert read_warc(spark, str(tmp_path / "warc")).collect() == []


def test_single_task_splits_output_at_max_file_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(web_archives, "FILE_BYTES", 16_000)
    captures = [
        make_arc_record(f"http://a.test/{n}", make_http_response(b"%d" % n))
        for n in range(300)
    ]
    (tmp_path / "a.arc").write_bytes(b"".join(captures))
    convert_arc(spark, str(tmp_path / "a.arc"), str(tmp_path / "warc"))
    assert (
        max(file.stat().st_size for file in (tmp_path / "warc").glob("part-*"))
        <= 16_000
    )
    rows_by_url = collect_by_key(read_warc(spark, str(tmp_path / "warc")), "url")
    assert [int(rows_by_url[f"http://a.test/{n}"].payload) for n in range(300)] == list(
        range(300)
    )
