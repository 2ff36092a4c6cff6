"""Token ids of a corpus as flat binary files that training jobs map into memory.

A folder holds, for each part ``p``:

- ``p.ids``: the ids of all its documents, one after another, each document closed by
  the end id; little-endian unsigned integers of 16 bits, or 32 if the vocabulary needs them;
- ``p.offsets``: where each document's ids start in the part, and the end; unsigned, 64 bits;
- ``p.docs``: the documents' ids; signed, 64 bits.

``parts.json`` lists the parts in document order with their ``base``, the number of ids
in all parts before. An id's position in the corpus is base + position in the part.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnwatch.llm.pretokens import PretokenEncoder
from txnwatch.llm.text import slices
from txnwatch.session import ship_package

NO_ID = np.iinfo(np.int64).min  # stands for a null doc_id in the files
DIGEST = "doc_id long, start long, n_tokens long, ids_crc32 long"


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int = 0) -> dict:
    """Writes the ids of every whole ``text`` in ascending ``doc_id`` order and returns
    the content of ``parts.json``.

    The ids are those of the library's plain call without special tokens added: the string
    of an added token in a text gets that token's id.
    A null text counts as empty: only its end id is written. Repeated ids keep all
    their rows; null ids come first. Each task writes files under names of its own
    attempt and reports them, so a task that is run again leaves no trace in
    ``parts.json``. ``folder`` must be on storage that all executors reach.
    """
    ship_package()
    size = len(json.loads(tokenizer_json)["model"]["vocab"])
    width = "<u2" if max(size, end_id + 1) <= 1 << 16 else "<u4"
    vocabulary = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get()
        part = f"part-{task.partitionId():06d}-{task.taskAttemptId()}"
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root)
        encoder = PretokenEncoder(vocabulary.value, added_tokens=True)
        ends, ids_of = [np.zeros(1, np.int64)], []
        with store.open_output_stream(f"{root}/{part}.ids") as out:
            for batch in batches:
                ids_of.append(batch["doc_id"].fill_null(NO_ID).to_numpy())
                for _, flat, bounds in slices(batch["text"]):
                    ids, at = encoder.encode(flat, bounds)
                    out.write(np.insert(ids, at[1:], end_id).astype(width))
                    ends.append(ends[-1][-1] + at[1:] + np.arange(1, len(at)))
        if not ids_of:
            return
        for suffix, values in (("offsets", np.concatenate(ends).astype("<u8")), ("docs", np.concatenate(ids_of).astype("<i8"))):
            with store.open_output_stream(f"{root}/{part}.{suffix}") as out:
                out.write(values)
        yield pa.RecordBatch.from_pylist([{"part": part, "docs": sum(map(len, ids_of)), "ids": int(ends[-1][-1])}])

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    # One row per part comes back, however many documents there are.
    parts = sorted((r.asDict() for r in ordered.mapInArrow(write, "part string, docs long, ids long").collect() if r.docs),
                   key=lambda r: r["part"])
    for r, base in zip(parts, accumulate((r["ids"] for r in parts), initial=0), strict=False):
        r["base"] = base
    index = {"width": width, "end_id": end_id, "parts": parts}
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    with store.open_output_stream(f"{root}/parts.json") as out:
        out.write(json.dumps(index).encode())
    return index


def open_part(folder: str, part: dict, width: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, offsets and document ids of one part: mapped into memory where the folder
    is mounted, read from a remote store."""
    store, root = fs.FileSystem.from_uri(folder)

    def load(suffix: str, kind: str) -> np.ndarray:
        path = f"{root}/{part['part']}.{suffix}"
        if isinstance(store, fs.LocalFileSystem):
            return np.memmap(path, kind, "r")
        with store.open_input_file(path) as f:
            return np.frombuffer(f.readall(), kind)

    return load("ids", width), load("offsets", "<u8"), load("docs", "<i8")


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Reads the files back, one task per part. Per document: ``doc_id``, ``start`` (ids
    of all documents before it), ``n_tokens`` with the end id, and ``ids_crc32``, the
    CRC-32 of its ids as little-endian unsigned 32-bit integers."""
    ship_package()
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_stream(f"{root}/parts.json") as f:
        index = json.loads(f.readall())
    parts, width = index["parts"], index["width"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (parts[i] for batch in batches for i in batch["id"].to_pylist()):
            ids, offsets, docs = open_part(folder, part, width)
            for lo in range(0, len(docs), 10_000):
                at = offsets[lo:lo + 10_001].astype(np.int64)
                crc = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(at[:-1], at[1:], strict=True)]
                doc = docs[lo:lo + 10_000]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc, mask=doc == NO_ID), pa.array(at[:-1] + part["base"]), pa.array(np.diff(at)),
                     pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(read, DIGEST)
