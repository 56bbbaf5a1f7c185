"""Writing results: coordinate-file text per frame and per-request tables.

Every write is one distributed Spark write; nothing is gathered on the driver.
Per-request outputs are written once for all requests with
``partitionBy``, then each request's partition folder is moved to the
request's own output path with a file-system rename, which moves no data.
Targets that already exist are refused, so a finished output is never
overwritten.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Frames of a request or a run that one task writes.
BLOCK_FRAMES = 256
#: Threads that put requests' files in place, and the requests that each takes at a time.
MOVERS, SHARE = 16, 8


@cache
def _path_class(jvm):
    """Hadoop's class of paths; Python asks the JVM for every part of such a name."""
    return jvm.org.apache.hadoop.fs.Path


def _hadoop(spark: SparkSession, path: str):
    p = _path_class(spark._jvm)(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def _each(work: Callable, items: Iterable) -> list:
    """``work`` on every item, several at a time, as each mostly waits for the file system."""
    items = list(items)
    shares = [items[k : k + SHARE] for k in range(0, len(items), SHARE)]
    pool = ThreadPoolExecutor(MOVERS)
    try:
        return [result for share in pool.map(lambda share: [work(item) for item in share], shares) for result in share]
    finally:
        pool.shutdown(cancel_futures=True)


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop(spark, path)
    return bool(fs.exists(p))


def _move(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename ``src`` to ``dst`` (creating parents); False if ``src`` is absent."""
    s, fs = _hadoop(spark, src)
    d, _ = _hadoop(spark, dst)
    if not fs.exists(s):
        return False
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")
    return True


def _copy(spark: SparkSession, src: str, dst: str) -> None:
    s, fs = _hadoop(spark, src)
    d, _ = _hadoop(spark, dst)
    jvm = spark._jvm
    jvm.org.apache.hadoop.fs.FileUtil.copy(fs, s, fs, d, False, spark._jsc.hadoopConfiguration())


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small marker file holding ``text`` (fails if it exists)."""
    p, fs = _hadoop(spark, path)
    out = fs.create(p, False)
    out.writeUTF(text)
    out.close()


def read_marker(spark: SparkSession, path: str) -> str | None:
    """The text of a marker file, or None when there is none."""
    p, fs = _hadoop(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return stream.readUTF()
    finally:
        stream.close()


def read_markers(spark: SparkSession, root: str, paths: list[str]) -> list[str | None]:
    """The text of each marker file ``<root>/<path>``, or None where there is none."""
    if not path_exists(spark, root):
        return [None] * len(paths)
    return _each(lambda path: read_marker(spark, f"{root}/{path}"), paths)


def publish_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a marker file that readers see whole or not at all."""
    draft = f"{path}-{uuid.uuid4().hex[:12]}"
    write_marker(spark, draft, text)
    _move(spark, draft, path)


def list_folder(spark: SparkSession, path: str) -> list[str]:
    """The names in a folder; none if it doesn't exist."""
    p, fs = _hadoop(spark, path)
    return [entry.getPath().getName() for entry in fs.listStatus(p)] if fs.exists(p) else []


def refuse_existing(spark: SparkSession, path: str) -> None:
    if path_exists(spark, path):
        raise FileExistsError(f"output already exists: {path}")


def _block(rows: DataFrame) -> list[Column]:
    """What deals a run's or request's rows out in blocks of frames; nothing without frames."""
    return [F.floor(F.col("frame_id") / BLOCK_FRAMES)] if "frame_id" in rows.columns else []


def _dealt(rows: DataFrame, *keys: str | Column) -> DataFrame:
    """``rows`` dealt by ``keys`` over a fixed number of tasks: making many small files takes longer than their size tells."""
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def write_text_per_frame(lines: DataFrame, path: str, frame_keys: list[str]) -> None:
    """Write ``line`` text with one file per frame under ``path/<key>=<value>/``.

    ``lines`` has ``frame_keys``, ``line_no`` and ``line``.  A task gets whole
    blocks of frames, so that a hot run spreads over its blocks and most folders are
    put in place as one.  Rows are sorted by line number inside each task, so
    every frame folder holds one file in line order.  An existing ``path`` is
    an error.
    """
    spark = lines.sparkSession
    refuse_existing(spark, path)
    rows = (
        _dealt(lines, *[k for k in frame_keys if k != "frame_id"], *_block(lines.select(*frame_keys)))
        .sortWithinPartitions(*frame_keys, "line_no")
        .select(*frame_keys, "line")
    )
    folder, fs = _hadoop(spark, path)
    if fs.getUri().getScheme() == "file" and all(kind in ("int", "bigint") for _, kind in rows.dtypes[:-1]):
        _write_mounted(rows, fs.makeQualified(folder).toUri().getPath())
        fs.create(_path_class(spark._jvm)(f"{path}/_SUCCESS"), False).close()
    else:
        rows.write.partitionBy(*frame_keys).text(path)


def _write_mounted(rows: DataFrame, path: str) -> None:
    """Write sorted lines with a file for each key, under a folder that every machine has mounted.

    Hadoop starts a process for every file that it makes in such a folder, to set its
    permissions, which takes far longer than writing a frame.  ``rows`` has whole-number
    keys and then ``line``.  A file gets its name when it is whole, so a task can run again.
    """
    keys = rows.columns[:-1]

    def folder(values: tuple) -> str:
        return os.path.join(path, *[f"{k}={'__HIVE_DEFAULT_PARTITION__' if v is None else v}" for k, v in zip(keys, values, strict=True)])

    def finish(values: tuple, texts: list[str]) -> None:
        os.makedirs(folder(values), exist_ok=True)
        draft = os.path.join(folder(values), f".{uuid.uuid4().hex}")
        with open(draft, "x", encoding="utf-8", newline="") as file:
            file.writelines(texts)
        os.replace(draft, os.path.join(folder(values), "part-00000.txt"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, texts, n_files = None, [], 0
        for batch in batches:
            *keys_of, lines = batch.columns
            changes = np.zeros(max(batch.num_rows - 1, 0), bool)
            for c in keys_of:
                at = c.fill_null(-1).to_numpy(zero_copy_only=False)
                missing = c.is_null().to_numpy(zero_copy_only=False)
                changes |= (at[1:] != at[:-1]) | (missing[1:] != missing[:-1])
            starts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
            for first, end in zip(starts[:-1], starts[1:], strict=True):
                if first == end:
                    continue
                values = tuple(c[first].as_py() for c in keys_of)
                if values != current and current is not None:
                    finish(current, texts)
                    texts, n_files = [], n_files + 1
                current = values
                texts.append("".join([f"{line or ''}\n" for line in lines[first:end].to_pylist()]))
        if current is not None:
            finish(current, texts)
            n_files += 1
        yield pa.RecordBatch.from_arrays([pa.array([n_files], pa.int64())], ["n_files"])

    rows.mapInArrow(write, "n_files long").agg(F.sum("n_files")).collect()


def publish_requests(spark: SparkSession, parts: dict[str, DataFrame], markers: dict[int, str], targets: dict[int, str], root: str, marker: str) -> None:
    """Store every request's rows under ``<root>/<output path>`` in one step each.

    ``parts`` names the outputs of a request (``parquet``, ``csv`` with a header
    line, and any other name for text in ``line_no`` order) and holds their rows
    with a ``request_id``; text may have a ``frame_id`` and then gets a file for
    each frame.  A request without rows gets empty outputs.  All outputs of a request
    and its ``marker`` file with the text in ``markers`` are put together in a staging
    folder, which is then renamed to the request's own, so that a stop at any
    time leaves a request either stored whole or not at all.  An output path
    that exists is refused.
    """
    root = root.rstrip("/")
    if path_exists(spark, root):
        _each(lambda out: refuse_existing(spark, f"{root}/{out}"), targets.values())
    staging = f"{root}/_staging-{uuid.uuid4().hex[:12]}"

    def publish(target: tuple[int, str]) -> None:
        request, out = target
        whole = f"{staging}/whole/{request}"
        for name in parts:
            if _move(spark, f"{staging}/{name}/_request={request}", f"{whole}/{name}"):
                continue
            if name in ("parquet", "csv"):
                _copy(spark, f"{staging}/{name}-empty", f"{whole}/{name}")
            else:
                folder, fs = _hadoop(spark, f"{whole}/{name}")
                fs.mkdirs(folder)
        write_marker(spark, f"{whole}/{marker}", markers[request])
        refuse_existing(spark, f"{root}/{out}")
        _move(spark, whole, f"{root}/{out}")

    try:
        for name, rows in parts.items():
            _write_part(rows, name, f"{staging}/{name}")
        _each(publish, targets.items())
    finally:
        folder, fs = _hadoop(spark, staging)
        fs.delete(folder, True)


def _write_part(rows: DataFrame, name: str, path: str) -> None:
    """Write ``rows`` with a folder for each request."""
    keyed = rows.withColumn("_request", F.col("request_id"))
    if name in ("parquet", "csv"):
        options = {"header": True} if name == "csv" else {}
        _dealt(keyed, "_request", *_block(rows)).write.partitionBy("_request").format(name).options(**options).save(path)
        rows.limit(0).coalesce(1).write.format(name).options(**options).save(f"{path}-empty")
    else:
        write_text_per_frame(keyed, path, ["_request", *[c for c in ("frame_id",) if c in rows.columns]])
