"""Archives that pack records in other ways than one to a member, whole and damaged; made up for the test."""

import gzip
import random

from salesmart.llm import warc


def record(body: bytes) -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: response\r\nWARC-Payload-Digest: sha1:{warc.payload_digest(body)}\r\n"
            f"Content-Length: {len(body)}\r\n\r\n").encode() + body + b"\r\n\r\n"


BODIES = [b"one", b"WARC/1.0 in a payload", b"\x1f\x8b\x08 too", b"four" * 50_000]


def read(data: bytes):
    rows = list(warc.salvage(data))
    return [r["payload"] for r in rows if "problem" not in r], [r for r in rows if "problem" in r]


def test_members_with_several_records():
    whole = b"".join(map(record, BODIES))
    mixed = gzip.compress(record(BODIES[0]) + record(BODIES[1])) + record(BODIES[2]) + gzip.compress(record(BODIES[3]))
    for data in (whole, gzip.compress(whole), mixed):
        assert read(data) == (BODIES, [])


def test_damage_within_a_member_is_logged():
    data = gzip.compress(record(b"a") + record(b"b").replace(b"\r\nb\r\n", b"\r\nx\r\n") + b"junk" + record(b"c"))
    found, gaps = read(data + gzip.compress(record(b"d")))
    assert found == [b"a", b"c", b"d"]
    assert len(gaps) == 1 and gaps[0]["problem"].startswith("payload digest does not fit (")


def test_records_before_damage_come_back():
    noise = [random.Random(i).randbytes(90_000) for i in range(4)]
    data = gzip.compress(b"".join(map(record, noise)))
    found, gaps = read(data[:len(data) - 50_000] + gzip.compress(record(b"next")))
    assert found == [*noise[:3], b"next"]
    assert len(gaps) == 1 and gaps[0]["offset"] == 0
