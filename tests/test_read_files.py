"""Read files are checked whole; contents are made up, some damaged on purpose."""

import gzip
import os
import random
import zlib

import pandas as pd
import pytest

from seqyard.operators import reads
from seqyard.plans import file_jobs

READ = b"@made_up\nACGT\n+\nIIII\n"


def plainly(data: bytes):
    """The same rules with the gzip module and whole lines in memory."""
    if not data:
        return "empty", 0, 0
    try:
        text = gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        return "gzip", None, None
    if not text:
        return "empty", 0, 0
    lines = text.removesuffix(b"\n").split(b"\n")
    fours = [lines[i:i + 4] for i in range(0, len(lines), 4)]
    if any(len(f) < 4 or f[0][:1] != b"@" or not f[1] or f[2][:1] != b"+" or len(f[1]) != len(f[3]) for f in fours):
        return "fastq", None, None
    return "ok", len(fours), sum(len(f[1]) for f in fours)


def packed(text: bytes) -> bytes:
    return gzip.compress(text, mtime=0)


ODD = [b"", packed(b""), b"\0\0", b"not gzip", packed(READ), packed(READ)[:-1], packed(READ)[:12], packed(READ) + b"\0" * 9,
       packed(READ) + b"x", packed(READ[:-1]), packed(READ + b"\n"), packed(READ[:8]) + packed(READ[8:]), packed(b"") + packed(READ),
       packed(READ.replace(b"\n", b"\r\n")), packed(b"@\n\n+\n\n"), packed(b"\n"), packed(b"@a\nAC\n+\nIII\n"), packed(b"a\nAC\n+\nII\n"),
       packed(b"@a\nAC\n-\nII\n"), packed(READ)[:-6] + b"\1" + packed(READ)[-5:], packed(b"@\nA\n+\n@\n" * 3)]


@pytest.mark.parametrize("size_in, size_out", [(1, 1), (7, 3), (1 << 16, 1 << 20)])
def test_pieces_of_any_size_give_the_plain_result(monkeypatch, size_in, size_out):
    monkeypatch.setattr(reads, "PIECE_IN", size_in)
    monkeypatch.setattr(reads, "PIECE_OUT", size_out)
    rng = random.Random(5)
    drawn = [b"".join(rng.choice([b"@", b"+", b"A", b"AC", b"\n", b"\n", READ]) for _ in range(rng.randrange(12))) for _ in range(300)]
    for data in ODD + [packed(d) for d in drawn]:
        cut = rng.randrange(len(data) + 1)
        assert reads.check_one([data[:cut], data[cut:]]) == plainly(data), data


def test_zero_bytes_between_members_are_damage():
    assert reads.check_one([packed(READ) + b"\0" + packed(READ)])[0] == "gzip"


def test_a_file_may_unpack_to_far_more_than_its_size():
    long = b"@a\n" + b"A" * 50_000_000 + b"\n+\n" + b"I" * 50_000_000
    assert reads.check_one([packed(long)]) == ("ok", 1, 50_000_000)


@pytest.mark.parametrize("from_disk", [False, True])
def test_mates_must_agree_and_bad_files_are_held_back(spark, scratch, from_disk):
    files = {"/a/x_R1_001.fastq.gz": packed(READ), "/a/x_R2_001.fastq.gz": packed(READ),
             "/a/y_R1.fastq.gz": packed(READ), "/a/y_R2.fastq.gz": packed(READ * 2),
             "/a/z_R1.fastq.gz": packed(READ), "/b/z_R2.fastq.gz": packed(READ),
             "/a/w_R1_R2.fastq.gz": packed(READ), "/a/w_R1_R1.fastq.gz": b"", "/a_R1/alone.fastq.gz": packed(READ),
             "/a/v_R1.fastq.gz": packed(READ), "/a/v_R2.fastq.gz": b"damaged"}
    pool = {"/a/x_R1_001.fastq.gz": b"older", "/pool/u_R1.fastq.gz": packed(READ), "/pool/u_R2.fastq.gz": packed(READ)}
    os.makedirs(f"{scratch}/tables")
    for name, rows in (("file_contents", files), ("payloads", pool)):
        pd.DataFrame(list(rows.items()), columns=["path", "content"]).to_parquet(f"{scratch}/tables/{name}.parquet", index=False)
    expected = dict.fromkeys(files | pool, "ok") | {
        "/a/y_R1.fastq.gz": "mates_differ", "/a/y_R2.fastq.gz": "mates_differ", "/a/z_R1.fastq.gz": "mate_missing", "/b/z_R2.fastq.gz": "mate_missing",
        "/a/w_R1_R2.fastq.gz": "mates_differ", "/a/w_R1_R1.fastq.gz": "empty", "/a/v_R1.fastq.gz": "mates_differ", "/a/v_R2.fastq.gz": "gzip"}
    if from_disk:
        for path, content in (pool | files).items():
            os.makedirs(os.path.dirname(f"{scratch}/disk{path}"), exist_ok=True)
            with open(f"{scratch}/disk{path}", "wb") as f:
                f.write(content)
        expected["/a/lost.fastq.gz"] = "unreadable"
        listing = [(p, os.path.basename(p), len(files.get(p, b""))) for p in [*files, "/a/lost.fastq.gz"]]
        pd.DataFrame(listing * 2, columns=["path", "name", "size_bytes"]).to_parquet(f"{scratch}/tables/fastq_listing.parquet", index=False)
        pd.DataFrame({"path": list(pool)}).to_parquet(f"{scratch}/tables/pool_events.parquet", index=False)
    found = file_jobs.check_read_files(spark, f"{scratch}/tables", f"{scratch}/out", f"{scratch}/disk" if from_disk else None).collect()
    assert {r.path: r.status for r in found} == expected and len(found) == len(expected)
    held = {r.path for r in spark.read.parquet(f"{scratch}/out/hold_back").collect()}
    assert held == {p for p, s in expected.items() if s != "ok"}
