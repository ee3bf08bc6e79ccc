import gzip
import hashlib

from reviewscope.llm.web_archive import read_archives, salvage, write_archives


def made_record(i, body=b"<p>made up for the test</p>"):
    block = b"HTTP/1.1 200 OK\r\n\r\n" + body + str(i).encode()
    head = (
        f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:{i}>\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(block).hexdigest()}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return head.encode() + block + b"\r\n\r\n"


def ids(rows):
    return [r["record_id"][10:-1] for r in rows if r["kind"] == "record"]


def check_cover(data, rows):
    at = 0
    for row in rows:
        assert row["offset"] == at
        at += row["length"]
    assert at == len(data)


def test_intact_archives():
    tricky = b"WARC/1.0\r\nContent-Length: 2\r\n\r\nab\r\n\r\n\x1f\x8b\x08"
    for pack in (bytes, gzip.compress):
        data = b"".join(pack(made_record(i, tricky)) for i in range(5))
        rows = list(salvage(data))
        check_cover(data, rows)
        assert ids(rows) == list("01234") and len(rows) == 5
    assert list(salvage(b"")) == []


def test_many_records_in_one_compressed_member():
    records = [made_record(i) for i in range(5)]
    whole = gzip.compress(b"".join(records))
    rows = list(salvage(whole + gzip.compress(made_record(5))))
    assert ids(rows) == list("012345") and len(rows) == 6
    assert {(r["offset"], r["length"]) for r in rows[:5]} == {(0, len(whole))} and rows[5]["offset"] == len(whole)
    # one record deliberately corrupted before it was compressed
    rows = list(salvage(gzip.compress(b"".join([*records[:2], records[2].replace(b"made up", b"changed"), *records[3:]]))))
    assert [r["kind"] for r in rows] == ["record", "record", "gap", "record", "record"] and ids(rows) == list("0134")


def test_damage_is_skipped_and_logged():
    # deliberately corrupted archives
    for pack in (bytes, gzip.compress):
        parts = [pack(made_record(i)) for i in range(6)]
        flipped = bytearray(parts[1])
        flipped[len(flipped) // 2] ^= 0xFF
        data = b"junk" + parts[0] + bytes(flipped) + parts[2] + parts[3][:40] + parts[4] + parts[5][:-9]
        rows = list(salvage(data))
        check_cover(data, rows)
        assert ids(rows) == ["0", "2", "4"]
        gaps = [(r["offset"], r["length"]) for r in rows if r["kind"] == "gap"]
        second = 4 + len(parts[0])
        assert gaps == [
            (0, 4), (second, len(parts[1])),
            (second + len(parts[1]) + len(parts[2]), 40), (len(data) - len(parts[5]) + 9, len(parts[5]) - 9),
        ]


def test_round_trip(spark, tmp_path):
    long = "<p>" + "é\r\n\r\nWARC/1.1\r\n" * 9_000
    rows = [
        (5, "http://a/b c\r\nX: y", long), (3, None, long), (9, "u", long), (1, "u", "short"), (2, "u", "short"),
        (4, "u", None), (6, "u", ""), (None, "u", long), (7, "u", "x" * 100), (7, "u", "x" * 100), (8, "u", "x" * 100),
    ]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id int, url string, html string, size int")
    write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z", archive_bytes=100_000)
    got = read_archives(spark, str(tmp_path / "a")).collect()
    assert len(got) == len(rows) and {r["kind"] for r in got} == {"record"}
    assert len({r["archive"] for r in got}) > 1
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    first = {long: 3, "x" * 100: 7}
    for row in got:
        page, _, html = next(r for r in rows if name(r[0]) == row["record_id"])
        payload = (html or "").encode()
        revisit = html in first and page != first[html]
        assert row["record_type"] == ("revisit" if revisit else "response")
        assert row["refers_to"] == (name(first[html]) if revisit else None)
        assert row["payload_bytes"] == len(payload) and row["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert row["payload"] == (None if revisit else payload)


def test_files_stay_within_their_limit(spark, tmp_path):
    limit = 200_000
    sizes = [10, 300, 5_000, 40_000, 90_000, 150_000, 500_000]
    pages = spark.range(1400).selectExpr(
        "id page_id", "'http://made.up/' || repeat('x', id % 900) url",
        f"id || repeat('y', element_at(array({', '.join(map(str, sizes))}), int(greatest(1, id % 50 - 42)))) html",
    ).coalesce(1)
    write_archives(pages, str(tmp_path / "a"), "2024-01-01T00:00:00Z", archive_bytes=limit)
    files = {}
    for row in read_archives(spark, str(tmp_path / "a")).select("archive", "kind", "length", "record_id").collect():
        assert row["kind"] == "record"
        files.setdefault(row["archive"], []).append(row["length"])
    assert sum(map(len, files.values())) == 1400
    assert all(sum(lengths) <= limit or len(lengths) == 1 for lengths in files.values())
    assert max(map(len, files.values())) > 50


def test_empty_table(spark, tmp_path):
    write_archives(spark.createDataFrame([], "page_id int, url string, html string"), str(tmp_path / "e"), "2024-01-01T00:00:00Z")
    assert read_archives(spark, str(tmp_path / "e")).count() == 0
