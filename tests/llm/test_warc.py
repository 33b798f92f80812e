"""WARC files: exact round trip, also with records inside payloads and parts smaller than records."""

from __future__ import annotations

import pytest

from shopseg.llm.warc import payload_digest, read_warc, record, write_warc


@pytest.mark.parametrize("part_bytes", [700, 5000, 1 << 24])
def test_round_trip(spark, part_bytes):
    # Made-up pages, some of which hold whole records or broken ones as text.
    inner = record(77, "http://inside", b"inner", payload_digest(b"inner"), None).decode()
    html = {i: f"<p>page {i} é {'x' * (37 * i % 900)}</p>" for i in range(60)}
    html |= {5: inner, 6: inner * 3, 7: "WARC/1.1\r\nContent-Length: 5\r\n\r\nabc", 8: "", 9: None, 10: inner, 40: html[3], 41: html[3], 42: "y" * 9000}
    rows = [(i, f"http://e.com/{i} a", h, "clash") for i, h in html.items()] + [(None, None, "no key", "clash"), (3, "http://e.com/3 a", html[3], "clash")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, digest string").repartition(3)
    found = read_warc(spark, write_warc(pages), part_bytes).collect()
    assert len(found) == len(rows)
    first: dict[str, int] = {}
    for i in sorted(html):
        first.setdefault(html[i] or "", i)
    for r in found:
        text = "no key" if r.key is None else html[r.key] or ""
        assert (r.payload_digest, r.payload_bytes) == (payload_digest(text.encode()), len(text.encode()))
        if r.key is None or first[text] == r.key:
            assert (r.record_type, r.refers_to, r.payload.decode()) == ("response", None, text)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", first[text], None)


@pytest.mark.parametrize("part_bytes", [50_000, 1 << 24])
def test_headers_of_any_length(spark, part_bytes):
    # Made-up pages; the first and the fourth have very long addresses.
    rows = [(i, f"http://e.com/{i}{'u' * (200_000 if i in (0, 3) else 9)}", f"page {i}") for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").coalesce(1)
    found = read_warc(spark, write_warc(pages), part_bytes).collect()
    assert sorted((r.key, r.url, r.payload.decode()) for r in found) == rows


def test_a_broken_chain_is_an_error(spark, tmp_path):
    pages = spark.createDataFrame([(i, "u", f"page {i}") for i in range(9)], "page_id long, url string, html string").coalesce(1)
    folder = write_warc(pages, str(tmp_path / "pages"))
    file = next((tmp_path / "pages").glob("*.warc"))
    # Deliberately damaged for the test: the fifth record no longer starts like one.
    parts = file.read_bytes().split(b"WARC/1.1\r\n")
    file.write_bytes(b"WARC/1.1\r\n".join(parts[:5]) + b"WARC/9.9\r\n" + b"WARC/1.1\r\n".join(parts[5:]))
    with pytest.raises(ValueError, match="the records end at byte"):
        read_warc(spark, folder, 700)


def test_small_payloads_are_all_responses(spark):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same"), (3, "u", "longer same"), (4, "u", "longer same")], "page_id long, url string, html string")
    found = {r.key: r.record_type for r in read_warc(spark, write_warc(pages, least_bytes=5)).collect()}
    assert found == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_empty_table(spark):
    assert read_warc(spark, write_warc(spark.createDataFrame([], "page_id long, url string, html string"))).collect() == []
