"""Object storage on executors: listing folders and copying objects.

Both run inside ``mapInPandas`` so the work spreads over the cluster: a
table of folders to list, or a table of (src, dst) moves to carry out.
Streams are opened with ``compression=None``: ``pyarrow.fs`` would otherwise
decompress a '.gz' on read and compress again on write, changing the bytes.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import position_within
from ..session import job_dir
from .paths import filesystem

LISTING_SCHEMA = "path string, folder string, name string, size_bytes long, modified_at timestamp"
RESULT_SCHEMA = ("src string, dst string, ok boolean, attempts int, error string, "
                 "started_at timestamp, finished_at timestamp, size_bytes long")
# Sizes and modification times: source's size and time, then the copy's.
RECORD_SCHEMA = "src string, dst string, stamps array<bigint>, finished_at timestamp"
MAX_ATTEMPTS = 5
CHUNK = 8 << 20
SHARE = 20_000           # files and folders after which a task hands over the folders still to be listed
TASK_BYTES = 16 << 30    # bytes of files that one task hashes or joins, on average at most


def _fs(path: str):
    return filesystem(path)


def list_roots(spark: SparkSession, roots: DataFrame | list[str], share: int = SHARE) -> DataFrame:
    """Recursive listing of every root on executors, one row per (root, file).

    A task walks the folders it is given.  After ``share`` entries it hands the folders that it has found
    but not walked to the next round, which deals them to all tasks, so a large root is shared.  Each
    round is written to shared storage.  Unlike the ``binaryFile`` source this keeps zero-byte files and
    names starting with '_' or '.', which markers and empty mates need.
    """
    if isinstance(roots, list):
        roots = spark.createDataFrame([(r,) for r in roots], "root string")
    todo = roots.select("root", F.lit(None).cast("string").alias("path")).distinct()
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    schema, out, rounds = f"root string, {LISTING_SCHEMA}, open boolean", job_dir(spark, "listing"), []
    while not rounds or not todo.isEmpty():
        found = todo.repartition(tasks, "root", "path").mapInPandas(lambda batches: _walk(batches, share), schema)
        rounds.append(f"{out}/{len(rounds)}")
        found.write.parquet(rounds[-1])
        todo = spark.read.schema(schema).parquet(rounds[-1]).filter("open").select("root", "path")
    return spark.read.schema(schema).parquet(*rounds).filter("not open").drop("open")


def _walk(batches: Iterator[pd.DataFrame], share: int) -> Iterator[pd.DataFrame]:
    """List the given folders, and those below them while the task's share lasts; the rest stay ``open``."""
    from pyarrow import fs as pafs
    columns = ["root", "path", "folder", "name", "size_bytes", "modified_at", "open"]
    entries = 0
    for b in batches:
        below = []
        for given, todo in ((True, list(zip(b["root"], b["path"]))), (False, below)):
            while todo and (given or entries < share):
                root, at = todo.pop()
                fs, p = _fs(root)
                out = []
                # A missing folder is empty; one that cannot be read stops the job instead of counting as empty.
                for info in fs.get_file_info(pafs.FileSelector(at or p, recursive=False, allow_not_found=True)):
                    entries += 1
                    if info.type == pafs.FileType.Directory:
                        below.append((root, info.path))
                    elif info.type == pafs.FileType.File:
                        folder, _, name = info.path.rpartition("/")
                        mtime = info.mtime.replace(tzinfo=timezone.utc) if info.mtime else None
                        out.append((root, info.path, folder, name, info.size, mtime, False))
                yield pd.DataFrame(out, columns=columns)
        yield pd.DataFrame([(root, at, None, None, None, None, True) for root, at in below], columns=columns)


def scan_folders(spark: SparkSession, roots: DataFrame | list[str]) -> DataFrame:
    """Recursive listing of every root, de-duplicated by path (roots may overlap)."""
    return list_roots(spark, roots).drop("root").dropDuplicates(["path"])


def prefix_inventory(spark: SparkSession, prefixes: DataFrame) -> DataFrame:
    """Objects and bytes found under each destination prefix, by listing the store itself.

    ``prefixes`` has a ``prefix`` column (a folder or an object-store URI).
    Each prefix is listed in full on an executor (the filesystem client walks
    every result page), so the count is what the store holds, whoever wrote it.
    """
    listed = list_roots(spark, prefixes.select(F.col("prefix").alias("root")))
    counts = listed.groupBy(F.col("root").alias("prefix")).agg(
        F.count(F.lit(1)).cast("bigint").alias("objects"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))
    return prefixes.select("prefix").distinct().join(counts, "prefix", "left").select(
        "prefix", F.coalesce("objects", F.lit(0)).cast("bigint").alias("objects"),
        F.coalesce("bytes", F.lit(0)).cast("bigint").alias("bytes"))


def _permanent(err: Exception, *paths: str) -> bool:
    """Whether another attempt is pointless.  Digits in the names of the files do not count."""
    text = str(err)
    for path in paths:
        text = text.replace(path, "").replace(path.rsplit("/", 1)[-1], "")
    return (isinstance(err, (FileNotFoundError, PermissionError)) or "AccessDenied" in text
            or re.search(r"\b403\b", text) is not None)


def _same_bytes(sfs, sp: str, dfs, dp: str) -> bool:
    """Whether two files of one size hold the same bytes."""
    with sfs.open_input_stream(sp, compression=None) as a, dfs.open_input_stream(dp, compression=None) as b:
        while chunk := a.read(CHUNK):
            if chunk != b.read(CHUNK):
                return False
    return True


def copy_one(src: str, dst: str, max_attempts: int = MAX_ATTEMPTS, backoff_s: float = 60.0):
    """Copy one object, skipping a destination that already holds the same bytes.

    Returns (ok, attempts, error, started_at, finished_at, size).  A skipped
    copy is ok with 0 attempts: nothing was sent.  Permission and not-found
    errors are final; other errors are retried with a growing wait.
    """
    from pyarrow import fs as pafs
    started = datetime.now(timezone.utc)
    attempts, error = 0, None
    while attempts < max_attempts:
        attempts += 1
        try:
            sfs, sp = _fs(src)
            dfs, dp = _fs(dst)
            info = sfs.get_file_info(sp)
            if info.type != pafs.FileType.File:
                raise FileNotFoundError(f"not found: {src}")
            have = dfs.get_file_info(dp)
            if have.type == pafs.FileType.File and have.size == info.size and _same_bytes(sfs, sp, dfs, dp):
                return True, 0, None, started, datetime.now(timezone.utc), info.size
            parent = dp.rsplit("/", 1)[0]
            dfs.create_dir(parent, recursive=True)
            tmp = f"{parent}/.{dp.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.part"
            with sfs.open_input_stream(sp, compression=None) as r, \
                    dfs.open_output_stream(tmp, compression=None) as w:
                while True:
                    chunk = r.read(CHUNK)
                    if not chunk:
                        break
                    w.write(chunk)
            dfs.move(tmp, dp)
            return True, attempts, None, started, datetime.now(timezone.utc), info.size
        except Exception as err:
            error = f"{type(err).__name__}: {err}"
            if _permanent(err, src, dst) or attempts == max_attempts:
                break
            time.sleep(backoff_s * (attempts - 1) + (1 if backoff_s else 0))
    return False, attempts, error, started, datetime.now(timezone.utc), None


def _stamp(path: str) -> tuple[int | None, int | None]:
    """Size and modification time of a file; nulls if it can't be told."""
    fs, p = _fs(path)
    try:
        info = fs.get_file_info(p)
    except OSError:
        return None, None
    return info.size, info.mtime_ns


def copy_objects(moves: DataFrame, max_attempts: int = MAX_ATTEMPTS, backoff_s: float = 60.0,
                 partitions: int | None = None, record: str | None = None) -> DataFrame:
    """Carry out a (src, dst) table; every distinct move gives one result row, failures included.

    Moves are hash-partitioned by destination, so a retried task redoes the
    same moves, and a move whose target already matches is skipped.  Two
    different sources aimed at one destination are not copied: each of them
    gets a failed row naming the clash, so neither overwrites the other.

    ``record`` is a folder that keeps the size and modification time of both files of every good copy.
    While neither has changed, later calls skip the copy without reading the files.
    """
    spark = moves.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    distinct = moves.select("src", "dst").distinct()
    sources = distinct.groupBy("dst").agg(F.count(F.lit(1)).alias("_sources"))
    todo = distinct.join(sources, "dst", "inner")
    if record is None:
        todo = todo.withColumn("_known", F.lit(None).cast("array<bigint>"))
    else:
        spark.createDataFrame([], RECORD_SCHEMA).write.mode("append").parquet(record)
        known = spark.read.schema(RECORD_SCHEMA).parquet(record).groupBy("src", "dst").agg(F.max_by("stamps", "finished_at").alias("_known"))
        todo = todo.join(known, ["src", "dst"], "left")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            out = []
            for s, d, k, known in zip(b["src"], b["dst"], b["_sources"], b["_known"]):
                now, stamps = datetime.now(timezone.utc), None
                if k > 1:
                    out.append((s, d, False, 0, f"clash: {k} sources for one destination", now, now, None, None))
                    continue
                if record is not None:
                    source = _stamp(s)   # taken before the copy, so a change during it is seen next time
                    stamps = [*source, *_stamp(d)]
                if known is not None and None not in stamps and list(known) == stamps:
                    out.append((s, d, True, 0, None, now, datetime.now(timezone.utc), source[0], None))
                    continue
                result = copy_one(s, d, max_attempts, backoff_s)
                if record is not None:
                    stamps = [*source, *_stamp(d)] if result[0] else None
                out.append((s, d, *result, stamps))
            yield pd.DataFrame(out, columns=["src", "dst", "ok", "attempts", "error", "started_at",
                                             "finished_at", "size_bytes", "stamps"])

    results = todo.repartition(n, "dst").select("src", "dst", "_sources", "_known").mapInPandas(run, f"{RESULT_SCHEMA}, stamps array<bigint>")
    if record is not None:
        path = f"{job_dir(spark, 'copies')}/results"
        results.write.parquet(path)
        results = spark.read.schema(results.schema).parquet(path)
        results.filter("ok and stamps is not null").select("src", "dst", "stamps", "finished_at").write.mode("append").parquet(record)
    return results.drop("stamps")


def rebase(path_col: str, root: str) -> F.Column:
    """Map 's3://bucket/key' (or '/abs/path') under a local or mounted ``root``."""
    return rebase_col(F.col(path_col), root)


def rebase_col(c: F.Column, root: str) -> F.Column:
    rel = F.regexp_replace(c, r"^[a-z0-9]+://", "")
    return F.concat(F.lit(root.rstrip("/") + "/"), F.regexp_replace(rel, r"^/+", ""))


DIGEST_SCHEMA = "path string, size_bytes long, md5 string, error string"
JOIN_SCHEMA = "dst string, ok boolean, sizes array<long>, size_merged long, md5 string, error string"


def chunks_of(path: str) -> Iterator[bytes]:
    """The stored bytes of a file, in chunks."""
    fs, p = _fs(path)
    with fs.open_input_stream(p, compression=None) as r:
        while chunk := r.read(CHUNK):
            yield chunk


def _md5_of(path: str) -> tuple[int, str]:
    import hashlib
    h, n = hashlib.md5(), 0
    for chunk in chunks_of(path):
        h.update(chunk)
        n += len(chunk)
    return n, h.hexdigest()


def dealt_by_bytes(files: DataFrame, key: str, size: str = "size_bytes") -> DataFrame:
    """Deal the rows to tasks so that all tasks have about as many bytes of files to read.

    Files are ranked by size and dealt in turns, forwards and backwards.  A task gets ``TASK_BYTES`` at
    most on average, and never more than the others by more than the largest file.
    """
    total = files.agg(F.sum(size).alias("n")).first()["n"] or 0
    n = max(int(files.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // TASK_BYTES))
    ranked = position_within(files, [], [F.desc_nulls_last(size), F.col(key)], "_rank")
    turn = (F.col("_rank") - 1) % (2 * n)
    return ranked.withColumn("_task", F.least(turn, 2 * n - 1 - turn).cast("int")).repartitionById(n, "_task").drop("_rank", "_task")


def file_digests(files: DataFrame, path_col: str = "path", size_col: str | None = None) -> DataFrame:
    """MD5 of the stored bytes of every file, streamed in chunks on executors.

    For files too large for a binary column: only paths travel through Spark,
    each task reads its files in 8 MiB chunks, so no file is held in memory.
    With known sizes the files are dealt to the tasks by their bytes.
    A file that cannot be read gives a row with its error instead of a digest.
    """
    if size_col is None:
        n = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        paths = files.select(F.col(path_col).alias("path")).distinct().repartition(n, "path")
    else:
        paths = dealt_by_bytes(files.groupBy(F.col(path_col).alias("path")).agg(F.max(size_col).alias("size_bytes")), "path").select("path")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for p in b["path"]:
                try:
                    out = (p, *_md5_of(p), None)
                except Exception as err:
                    out = (p, None, None, f"{type(err).__name__}: {err}")
                yield pd.DataFrame([out], columns=["path", "size_bytes", "md5", "error"])

    return paths.mapInPandas(run, DIGEST_SCHEMA)


def join_one(sources: list[str], dst: str) -> tuple:
    """Write the bytes of all ``sources``, in order, to ``dst`` through a temporary name; sources are only read.

    Refuses (writes nothing) when a source is missing or empty, as the joined file would then equal
    the rest.  Returns (ok, sizes, merged size, md5, error).
    """
    import hashlib
    from pyarrow import fs as pafs
    files = [_fs(s) for s in sources]
    infos = [fs.get_file_info(p) for fs, p in files]
    if any(i.type != pafs.FileType.File for i in infos):
        return False, None, None, None, "not found"
    sizes = [i.size for i in infos]
    if 0 in sizes:
        return False, sizes, sum(sizes), None, "Warning: Size mismatch"
    dfs, dp = _fs(dst)
    parent = dp.rsplit("/", 1)[0]
    dfs.create_dir(parent, recursive=True)
    tmp = f"{parent}/.{dp.rsplit('/', 1)[1]}.{uuid.uuid4().hex}.part"
    h, n = hashlib.md5(), 0
    with dfs.open_output_stream(tmp, compression=None) as w:
        for fs, p in files:
            with fs.open_input_stream(p, compression=None) as r:
                while chunk := r.read(CHUNK):
                    w.write(chunk)
                    h.update(chunk)
                    n += len(chunk)
    dfs.move(tmp, dp)
    return True, sizes, n, h.hexdigest(), None


def join_files(plan: DataFrame) -> DataFrame:
    """Carry out a (dst, sources, size_bytes) table: each ``dst`` gets the bytes of its ``sources`` in order.

    ``size_bytes`` is what there is to read; it only spreads the work.  Returns one row per ``dst``.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for dst, sources in zip(b["dst"], b["sources"]):
                try:
                    out = (dst, *join_one(list(sources), dst))
                except Exception as err:
                    out = (dst, False, None, None, None, f"{type(err).__name__}: {err}")
                yield pd.DataFrame([out], columns=["dst", "ok", "sizes", "size_merged", "md5", "error"])

    return dealt_by_bytes(plan.select("dst", "sources", "size_bytes"), "dst").mapInPandas(run, JOIN_SCHEMA)


def merge_files(pairs: DataFrame) -> DataFrame:
    """Carry out a (first, second, dst) table of merges by streaming bytes on executors; one row per merge."""
    plan = pairs.select("dst", F.array("first", "second").alias("sources"), F.lit(0).cast("bigint").alias("size_bytes")).distinct()
    return join_files(plan).select("dst", "ok", F.get("sizes", F.lit(0)).alias("size_1"), F.get("sizes", F.lit(1)).alias("size_2"),
                                   "size_merged", "md5", "error")


STORED_SCHEMA = "path string, file string, size_bytes long"


def planned_files(contents: DataFrame, root: str) -> DataFrame:
    """Where ``store_files`` puts each (path, content) row below ``root``: (path, file, size_bytes)."""
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    return contents.select("path", rebase("path", f"{root}/contents").alias("file"), size.alias("size_bytes"))


def store_files(contents: DataFrame, root: str, wanted: DataFrame) -> None:
    """Write the (path, content) rows whose ``file`` is ``wanted`` as files below ``root``.

    Jobs that join, hash or copy files by path use it when the files are kept in a table.  Even a small
    file takes up a whole block of the disk, so a job asks only for the files that it reads.  A later call
    writes only those that are not on record.
    """
    from .sinks import write_bytes

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            for file, content in zip(b["file"], b.pop("content")):
                write_bytes(file, content or b"")
            yield b

    spark, record = contents.sparkSession, f"{root}/stored"
    spark.createDataFrame([], STORED_SCHEMA).write.mode("append").parquet(record)
    known = spark.read.schema(STORED_SCHEMA).parquet(record).select("file")
    rows = contents.withColumn("file", rebase("path", f"{root}/contents")).join(
        wanted.select("file").distinct().join(known, "file", "left_anti"), "file", "left_semi")
    size = F.coalesce(F.octet_length("content"), F.lit(0)).cast("bigint")
    rows.select("path", "file", size.alias("size_bytes"), "content").mapInPandas(run, STORED_SCHEMA).write.mode("append").parquet(record)


PUT_SCHEMA = "path string, ok boolean, attempts int, error string, size_bytes long"


def put_objects(objects_df: DataFrame, path_col: str = "path", body_col: str = "body") -> DataFrame:
    """Write one small text object per row unless the same object is already there.

    An object already present is ok with 0 attempts, like a skipped copy, so
    a rerun adds nothing.  Writes go through a temporary name.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        from .sinks import write_bytes
        for b in batches:
            out = []
            for path, body in zip(b["_p"], b["_b"]):
                data = (body or "").encode("utf-8")
                try:
                    fs, p = _fs(path)
                    have = fs.get_file_info(p)
                    if have.type == pafs.FileType.File and have.size == len(data):
                        with fs.open_input_file(p) as there:
                            same = there.read() == data
                        if same:
                            out.append((path, True, 0, None, len(data)))
                            continue
                    write_bytes(path, data)
                    out.append((path, True, 1, None, len(data)))
                except Exception as err:
                    out.append((path, False, 1, f"{type(err).__name__}: {err}", None))
            yield pd.DataFrame(out, columns=["path", "ok", "attempts", "error", "size_bytes"])

    return objects_df.select(F.col(path_col).alias("_p"), F.col(body_col).alias("_b")).mapInPandas(run, PUT_SCHEMA)
