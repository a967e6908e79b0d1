"""Tests for reading WARC files and resolving revisit records. All captures are synthetic."""

import gzip
from collections import Counter
from datetime import UTC, datetime, timedelta
from random import Random

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, lit

from kintrace.llm.revisits import canonical_url, resolve_revisits
from kintrace.llm.warc import parse_records, read_warc
from tests.comparison import collect_row_counts, table

PAGE = "https://example.org/page"
START = datetime(2025, 1, 1, tzinfo=UTC)


def record(kind, name, hour, block, url=PAGE, fields=()):
    date = (
        None if hour is None else f"{START + timedelta(hours=hour):%Y-%m-%dT%H:%M:%SZ}"
    )
    warc_fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": name,
        "WARC-Target-URI": url,
        "WARC-Date": date,
    }
    lines = [f"{field}: {value}" for field, value in warc_fields.items() if value]
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, *fields, f"Content-Length: {len(block)}", "", ""]
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def response(name, hour, *headers, status=200, body=None, **kwargs):
    http_header = "\r\n".join([f"HTTP/1.1 {status} Made up", *headers, "", ""]).encode()
    return record(
        "response",
        name,
        hour,
        http_header + (body or f"body of {name}".encode()),
        **kwargs,
    )


def revisit(name, hour, *headers, **kwargs):
    return record(
        "revisit",
        name,
        hour,
        "\r\n".join(["HTTP/1.1 304 Not Modified", *headers, "", ""]).encode(),
        **kwargs,
    )


def resolved(spark, records):
    parsed_df = parse_records(
        table(spark, [(content,) for content in records], "record binary")
    )
    return resolve_revisits(
        parsed_df.withColumns(
            dict.fromkeys(["page", "content", "outcome", "day"], lit("other"))
        )
    )


@pytest.mark.parametrize(
    ("name", "pack"),
    [("a.warc", bytes), ("a.warc", gzip.compress), ("a.warc.gz", gzip.compress)],
)
def test_splits_records_by_content_length_and_preserves_payload_bytes(
    spark, tmp_path, name, pack
):
    body = b"\xff\xe2\r\n\r\nWARC/1.1\r\n" + bytes(range(256)) * 9000
    records = [
        record("warcinfo", "info", 0, b"software: none", url=None),
        response("é", 5, "X-Long: a", "\tb", "x-long:c", body=body),
    ]
    (tmp_path / name).write_bytes(b"".join(map(pack, records)))
    info, page = read_warc(spark, str(tmp_path)).orderBy("date").toArrow().to_pylist()
    assert (info["type"], info["url"], info["status"], info["payload"]) == (
        "warcinfo",
        None,
        None,
        b"software: none",
    )
    assert (page["record_id"], page["url"], page["status"]) == ("é", PAGE, 200)
    assert page["date"] == START + timedelta(hours=5)
    assert page["headers"] == [
        {"name": "x-long", "value": "a b"},
        {"name": "x-long", "value": "c"},
    ]
    assert page["payload"] == body


def test_truncated_file_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(response("a", 0)[:-9])
    with pytest.raises(PythonException, match="cut.warc is not a whole WARC file"):
        read_warc(spark, str(tmp_path)).collect()


def test_canonicalizes_urls(spark):
    expected = {
        "HTTP://user@WWW.Example.org:80": "example.org/",
        " https://example.org.:443/A/b?z=1&utm_source=x&a=2&gclid#top": "example.org/A/b?a=2&z=1",
        "http://example.org:8080/?": "example.org:8080/",
        "example.org/a?not_utm_x=1": "example.org/a?not_utm_x=1",
        " ": None,
        None: None,
    }
    urls_df = table(spark, [(url,) for url in expected], "url string")
    assert dict(urls_df.select("url", canonical_url(col("url"))).collect()) == expected


def test_only_permitted_headers_are_merged(spark):
    stored_headers = ['ETag: "1"', "Content-Length: 9", "Content-Type: text/html"]
    stored_headers += ["Set-Cookie: a", "Set-Cookie: b", "X-Hop: old"]
    revisit_headers = [
        'etag: W/"1"',
        "Content-Length: 0",
        "Set-Cookie: c",
        "Connection: close, X-Hop",
        "X-Hop: new",
        "Age: 4",
    ]
    records = [
        response("a", 0, *stored_headers),
        revisit("r", 1, *revisit_headers, url="http://www.example.org/page#x"),
    ]
    (row,) = resolved(spark, records).collect()
    assert (row.outcome, row.validator, row.response_id, row.payload) == (
        "resolved",
        "etag",
        "a",
        b"body of a",
    )
    assert [": ".join(header) for header in row.headers] == [
        *["content-length: 9", "content-type: text/html", "x-hop: old"],
        *['etag: W/"1"', "set-cookie: c", "age: 4"],
    ]


def test_revisit_has_no_payload_when_response_lacks_its_validator(spark):
    records = [
        response("a", 0, "Last-Modified: Monday"),
        revisit("tagged", 1, 'ETag: "v9"'),
        revisit("bare", 1),
    ]
    actual = {
        row.record_id: (row.outcome, row.payload)
        for row in resolved(spark, records).collect()
    }
    assert actual == {
        "tagged": ("validator_missing", None),
        "bare": ("resolved", b"body of a"),
    }


def test_outcomes_for_ties_mismatches_and_malformed_records(spark):
    profile = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"
    records = [
        response("old", 0, 'ETag: "old"'),
        *[
            response(
                record_id,
                30,
                'ETag: "new"',
                "Last-Modified: Monday",
                fields=["WARC-Payload-Digest: sha1:AB"],
            )
            for record_id in ("x", "y", "y")
        ],
        response("gone", 31, status=404),
        response("cut", 32, fields=["WARC-Truncated: length"]),
        revisit("too early", 0),
        revisit("same instant", 30, 'ETag: "old"'),
        *[revisit("stale", 40, 'ETag: "old"', "Last-Modified: Monday")] * 2,
        revisit(
            "dated",
            40,
            "Last-Modified: Monday",
            fields=["WARC-Payload-Digest: sha256:CD"],
        ),
        revisit(
            "other bytes", 40, 'ETag: "new"', fields=["WARC-Payload-Digest: sha1:CD"]
        ),
        revisit("other record", 40, fields=["WARC-Refers-To: old"]),
        record("revisit", None, 900, b"", fields=[f"{profile}server-not-modified"]),
        record(
            "revisit",
            "other profile",
            40,
            b"",
            fields=[f"{profile}identical-payload-digest"],
        ),
        *[
            revisit("undated", None),
            revisit("nowhere", 40, url=None),
            response("undated", None),
        ],
        *[None, b"", b"\xff junk"],
    ]
    result_df = resolved(spark, records).select(
        "record_id", "outcome", "validator", "response_id", "payload"
    )
    assert collect_row_counts(result_df) == Counter(
        [
            ("too early", "no_earlier_response", None, None, None),
            ("same instant", "resolved", "etag", "old", b"body of old"),
            *[("stale", "validator_mismatch", "etag", "y", None)] * 2,
            ("dated", "resolved", "last_modified", "y", b"body of y"),
            ("other bytes", "validator_mismatch", "payload_digest", "y", None),
            ("other record", "validator_mismatch", "refers_to", "y", None),
            (None, "resolved", None, "y", b"body of y"),
            ("undated", "incomplete_record", None, None, None),
            ("nowhere", "incomplete_record", None, None, None),
        ]
    )


def test_as_of_join_matches_brute_force(spark, as_if_large):
    rng = Random(17)
    urls = [f"{PAGE}/{n}" for n in rng.choices(range(30), [60] + [1] * 29, k=900)]
    visits = [(f"{n:03}", rng.randrange(400), url) for n, url in enumerate(urls)]
    responses, revisits = visits[:120], visits[120:]
    records = [response(record_id, hour, url=url) for record_id, hour, url in responses]
    records += [revisit(record_id, hour, url=url) for record_id, hour, url in revisits]
    expected = [
        (
            record_id,
            max(
                (
                    (resp_hour, resp_id)
                    for resp_id, resp_hour, resp_url in responses
                    if resp_url == url and resp_hour < hour
                ),
                default=(0, None),
            )[1],
        )
        for record_id, hour, url in revisits
    ]
    assert collect_row_counts(
        resolved(spark, records).select("record_id", "response_id")
    ) == Counter(expected)


def test_many_revisits_resolve_to_same_response(spark):
    records = [
        *[response("a", 0)] * 2,
        *[revisit(str(hour), hour) for hour in range(1, 601)],
    ]
    assert collect_row_counts(resolved(spark, records).select("payload")) == Counter(
        {(b"body of a",): 600}
    )


def test_empty_input_returns_no_rows(spark):
    assert resolved(spark, []).collect() == []
