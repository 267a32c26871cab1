"""Tests for derived WARC records and archive round trips. All captures are synthetic."""

import gzip
import json

import pytest

from tallyward.llm import warc
from tallyward.llm.derivatives import derive_records
from tallyward.llm.markup import parse_html
from tests.llm import corpus
from tests.support import assert_same_rows

PAGE_HTML = (
    "<!DOCTYPE html><title>A &amp; B</title><script>x='</p>'</script><!-- <p>no -->"
    "<p>caf\xe9 <b>au</b>\n lait<br>1 < 2</p><a title='>' HREF=\"/n?a=1&amp;b\">next</a>"
)
EXPECTED_TEXT = "café au lait\n1 < 2\nnext"


def make_response_record(name, body, *http_headers, **warc_overrides):
    block = "\r\n".join(["HTTP/1.1 200 OK", *http_headers, "", ""]).encode() + body
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<urn:test:{name}>",
        "WARC-Date": "2024-05-06T07:08:09Z",
        "WARC-Target-URI": f"https://example.org/{name}",
        "WARC-Block-Digest": warc.digest(block),
    }
    return warc.format_record(
        warc_headers | {k.replace("_", "-"): v for k, v in warc_overrides.items()},
        block,
    )


def run_derive_records(spark, records):
    records_df = corpus.table(spark, "number int, record binary", enumerate(records))
    return derive_records(
        corpus.with_extra_columns(records_df, "problem"), keep=["number", "problem"]
    )


@pytest.mark.parametrize(
    "html, text",
    [
        (PAGE_HTML, EXPECTED_TEXT),
        ("kept<script>never closed", "kept"),
        ("<a " * 100_000, ""),
        ("<!--" * 100_000, ""),
        ("&#" + "9" * 5000 + ";", "�"),
    ],
    ids=range(5),
)
def test_extracts_text_from_malformed_html(html, text):
    assert parse_html(html).text == text


def test_digest_is_sha1_in_base32():
    assert warc.digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    payload_digest = warc.digest(PAGE_HTML.encode())
    http_headers = (
        "Content-Type: text/html",
        "Set-Cookie: a",
        "Set-Cookie: b,",
        " folded",
    )
    source_record = make_response_record(
        "a", PAGE_HTML.encode(), *http_headers, WARC_Payload_Digest=payload_digest
    )
    rows = run_derive_records(spark, [source_record]).orderBy("warc_type").collect()
    text_record, metadata_record = records = [
        warc.parse_record(row.record) for row in rows
    ]
    for row, record in zip(rows, records):
        assert record.get("warc-refers-to") == row.refers_to == "<urn:test:a>"
        assert record.get("warc-record-id") == row.record_id
        assert record.get("warc-target-uri") == "https://example.org/a"
        assert record.get("warc-date") == "2024-05-06T07:08:09Z"
        assert (
            record.get("warc-block-digest")
            == row.block_digest
            == warc.digest(record.body)
        )
        assert (row.source_payload_digest, row.source_digests_match) == (
            payload_digest,
            True,
        )
    assert text_record.body.decode() == EXPECTED_TEXT
    assert (
        metadata_record.get("warc-concurrent-to")
        == rows[0].record_id
        != rows[1].record_id
    )

    metadata = json.loads(metadata_record.body)
    assert (
        list(map(tuple, metadata["warc_headers"]))
        == warc.parse_record(source_record).fields
    )
    assert metadata["http_headers"][1:] == [
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, folded"],
    ]
    assert (metadata["title"], metadata["links"]) == ("A & B", ["/n?a=1&b"])


def test_handles_encodings_and_corrupt_records(spark):
    html_header = "Content-Type: text/html"
    gzipped_body = gzip.compress(PAGE_HTML.encode())
    chunked_body = b"5\r\n%b\r\n%x;x\r\n%b\r\n0\r\n\r\n" % (
        gzipped_body[:5],
        len(gzipped_body) - 5,
        gzipped_body[5:],
    )
    encoding_headers = ("Transfer-Encoding: chunked", "Content-Encoding: gzip")
    encoded_record = make_response_record(
        "a",
        chunked_body,
        html_header,
        *encoding_headers,
        WARC_Payload_Digest=warc.digest(gzipped_body),
    )
    long_text = "word " * 500_000
    # Each case is (record, text, problem, digests match). Some records are deliberately corrupt.
    cases = [
        (encoded_record, EXPECTED_TEXT, None, True),
        (
            make_response_record(
                "b", PAGE_HTML.encode("latin-1"), html_header + "; charset=latin-1"
            ),
            EXPECTED_TEXT,
            None,
            True,
        ),
        (
            make_response_record(
                "c", PAGE_HTML.encode(), html_header + "; charset=unheard-of"
            ),
            EXPECTED_TEXT,
            None,
            True,
        ),
        (
            make_response_record("d", b"", html_header, WARC_Block_Digest=None),
            "",
            None,
            None,
        ),
        (
            make_response_record("e", long_text.encode(), "Content-Type: text/plain"),
            long_text,
            None,
            True,
        ),
        (
            make_response_record(
                "f", b"x", html_header, WARC_Payload_Digest=warc.digest(b"y")
            ),
            "x",
            None,
            False,
        ),
        (
            make_response_record("g", b"\x89PNG", "Content-Type: image/png"),
            None,
            "not_text",
            True,
        ),
        (
            make_response_record(
                "h", gzipped_body[:20], html_header, encoding_headers[1]
            ),
            None,
            "undecodable",
            True,
        ),
        (
            make_response_record("i", b"cut short", html_header)[:-9],
            None,
            "malformed",
            None,
        ),
        (b"", None, "malformed", None),
        (None, None, "malformed", None),
    ]
    cases.append(cases[0])
    request_record = make_response_record("j", b"", WARC_Type="request")
    rows = run_derive_records(
        spark, [*(case[0] for case in cases), request_record]
    ).collect()
    conversion_rows = [row for row in rows if row.warc_type == "conversion"]
    text_by_number = {
        row.number: warc.parse_record(row.record).body.decode()
        for row in conversion_rows
    }
    assert_same_rows(
        [
            (
                row.number,
                text_by_number.get(row.number),
                row.problem,
                row.source_digests_match,
            )
            for row in rows
            if row.warc_type != "conversion"
        ],
        [(number, *case[1:]) for number, case in enumerate(cases)],
    )


@pytest.mark.parametrize("compression", ["gzip", "none"])
def test_archives_round_trip(spark, folder, compression):
    records = [
        make_response_record(i, b"\xff\x00\r\n\r\nWARC/1.1\r\n" * i) for i in range(30)
    ]
    records_df = corpus.table(
        spark, "record binary", [(record,) for record in [*records, None]]
    )
    warc.write_archives(records_df, folder, compression)
    assert_same_rows(warc.read_archives(spark, folder).select("record"), zip(records))


def test_reader_continues_after_corrupt_records(spark, tmp_path):
    first = make_response_record("a", b"1")
    second = make_response_record("b", b"2")
    (tmp_path / "noisy.warc").write_bytes(first + b"noise\nmore noise\n" + second)
    (tmp_path / "cut.warc.gz").write_bytes(
        gzip.compress(first) + gzip.compress(second)[:30]
    )
    result_df = warc.read_archives(spark, str(tmp_path)).select("record")
    assert_same_rows(result_df, zip([first, None, second, first, None]))


def test_empty_table(spark):
    assert run_derive_records(spark, []).isEmpty()
