"""Near-duplicate documents by an inverted join over MinHash signature coordinates.

Every distinct shingle set gets a signature of ``coordinates`` minima. A document is
posted under its rarest coordinate-value pairs only: two signatures that agree in at
least ``matches`` coordinates must share one of the ``coordinates - matches + 1``
rarest (prefix filter), so the long posting lists of common phrases are skipped.
Lists led by the same central document are merged into one cluster and collisions are
counted there; documents with pairs above the threshold are confirmed on their full
shingle sets. A large cluster is cut into blocks, and each task emits a spanning set of the
links it finds, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnwatch.llm.components import connected_components
from txnwatch.llm.text import U64, shingles, slices, words
from txnwatch.session import new_run_dir, ship_package

COORDINATES = 32
# At similarity 0.8 a pair agrees in 25.6 of 32 coordinates on average; fewer than 17
# has a probability of about 2 in 10,000.
MATCHES = 17
RARITY_BUCKETS = 1 << 18  # size of the table of posting-list lengths that every task holds
BLOCK_ROWS = 3000  # documents of one block of a cluster when collisions are counted
BLOCK_SHINGLES = 1 << 20  # shingles of one block when sets are compared

SKETCH = "doc_id long, text_key long, n_shingles long, set_a long, set_b long, signature binary"
MULTIPLIERS = np.random.default_rng(7).integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * U64(2) + U64(1)


def text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text."""
    for _, flat, bounds in slices(texts):
        h, at = shingles(*words(flat, bounds), size)
        for i in range(len(at) - 1):
            yield np.unique(h[at[i]:at[i + 1]])


def set_hash(s: np.ndarray) -> tuple[int, int]:
    """A 128-bit hash of a shingle set, as two signed numbers."""
    both = np.array([np.bitwise_xor.reduce(s), np.add.reduce(s * (s | U64(1)), dtype=U64)], U64)
    return tuple(both.view(np.int64).tolist())


def text_key(text: Column) -> Column:
    """Tells apart the rows of a repeated id by their texts."""
    return F.xxhash64(text.cast("string"))


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit hash of the set and its signature."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, a, b, sig = [], [], [], []
            for s in text_sets(batch["text"], size):
                n.append(len(s))
                first, second = set_hash(s)
                a.append(first)
                b.append(second)
                low = (s[:, None] * MULTIPLIERS).min(axis=0) if len(s) else np.zeros(COORDINATES, U64)
                sig.append((low >> U64(32)).astype(np.uint32).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["text_key"], pa.array(n, pa.int64()), pa.array(a, pa.int64()),
                 pa.array(b, pa.int64()), pa.array(sig, pa.binary())],
                ["doc_id", "text_key", "n_shingles", "set_a", "set_b", "signature"])

    named = F.when(F.col("doc_id").isNotNull(), F.col("text").cast("string")).alias("text")
    return docs.select(F.col("doc_id").cast("long"), named, text_key(F.col("text")).alias("text_key")).mapInArrow(sketch, SKETCH)


def _coordinate_keys(signatures: pa.Array) -> np.ndarray:
    """One 64-bit key per document and coordinate-value pair."""
    flat = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, COORDINATES)
    return (flat.astype(np.int64) << 5) | np.arange(COORDINATES)


def _posting_lengths(sets: DataFrame) -> np.ndarray:
    """Upper estimates of all posting lists' lengths: a table of fixed size, each list
    counted in one bucket. They only order the pairs, so any error costs time, not links."""
    def count(batches):
        total = np.zeros(RARITY_BUCKETS, np.int64)
        for batch in batches:
            if batch.num_rows:
                total += np.bincount((_coordinate_keys(batch["signature"]) * 0x9E3779B1 >> 7 & RARITY_BUCKETS - 1).ravel(),
                                     minlength=RARITY_BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["bucket", "n"])

    counted = sets.select("signature").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    got = counted.toPandas()  # at most RARITY_BUCKETS rows
    lengths = np.zeros(RARITY_BUCKETS, np.int64)
    lengths[got["bucket"].to_numpy(np.int64)] = got["n"].to_numpy(np.int64)
    return lengths


def _postings(sets: DataFrame, lengths: np.ndarray) -> DataFrame:
    """Each set under its rarest coordinate-value pairs. ``centre`` grows with how
    common all its coordinates are: in a group of edited copies it is largest for the
    copy most like all others."""
    shared = sets.sparkSession.sparkContext.broadcast(lengths)
    kept = COORDINATES - MATCHES + 1

    def post(batches):
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = _coordinate_keys(batch["signature"])
            n = shared.value[keys * 0x9E3779B1 >> 7 & RARITY_BUCKETS - 1]
            order = np.lexsort((keys, n), axis=1)[:, :kept]
            n_kept = np.take_along_axis(n, order, 1).ravel()
            listed = n_kept > 1  # a list of one joins nothing
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.take_along_axis(keys, order, 1).ravel()[listed]),
                 pa.array(np.repeat(np.log2(n).sum(axis=1), kept)[listed]),
                 pa.array(np.repeat(batch["node"].to_numpy(), kept)[listed]),
                 pa.array(np.repeat(batch["n_shingles"].to_numpy(), kept)[listed])],
                ["key", "centre", "node", "n_shingles"])

    return sets.select("node", "n_shingles", "signature").mapInArrow(
        post, "key long, centre double, node long, n_shingles long")


def _clusters(postings: DataFrame) -> DataFrame:
    """``(cluster, node)``: the documents of all lists led by the same central document."""
    lists = (postings.groupBy("key").agg(F.max(F.struct("centre", "node")).alias("lead"), F.count("*").alias("n"))
             .where("n > 1").select("key", F.col("lead.node").alias("cluster")))
    return postings.join(lists, "key").select("cluster", "node", "n_shingles").distinct()


def _in_blocks(members: DataFrame, weight: Column, capacity: int) -> DataFrame:
    """Adds ``block``, ``i`` and ``j``: a cluster heavier than ``capacity`` is dealt over
    blocks, and each member goes to every pair of blocks that its own is part of."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum(weight) / capacity).cast("int").alias("blocks"))
    return (members.join(blocks, "cluster")
            .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .withColumns({"i": F.least("block", "other"), "j": F.greatest("block", "other")}).drop("other", "blocks"))


def _by_group(df: DataFrame) -> DataFrame:
    keys = ["cluster", "i", "j"]
    return df.repartition(*keys).sortWithinPartitions(*keys)


def colliding_pairs(signatures: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Which pairs of signatures agree in ``MATCHES`` coordinates or more; with two
    ``sides``, only pairs across them."""
    if len(sides) <= 64:
        hits = (signatures[:, None, :] == signatures[None, :, :]).sum(axis=2)
    else:  # one coordinate at a time, to keep the table of pairs small
        hits = np.zeros((len(sides), len(sides)), np.uint8)
        for c in range(COORDINATES):
            hits += signatures[:, c, None] == signatures[None, :, c]
    near = hits >= MATCHES
    if (sides != sides[0]).any():
        near &= sides[:, None] != sides[None, :]
    np.fill_diagonal(near, False)
    return near


def _colliding_members(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """The members that collide often enough with another one of their cluster."""
    def collide(batches):
        def rows():
            for batch in batches:
                key = zip(*(batch[c].to_pylist() for c in ("cluster", "i", "j")), strict=True)
                yield from zip(key, *(batch[c].to_pylist() for c in ("node", "n_shingles", "block", "signature")), strict=True)

        out = []
        for (cluster, _, _), group in groupby(rows(), key=lambda r: r[0]):
            _, ids, sizes, sides, signatures = zip(*group, strict=True)
            if len(ids) > 1:
                flat = np.frombuffer(b"".join(signatures), np.uint32).reshape(-1, COORDINATES)
                near = colliding_pairs(flat, np.array(sides)).any(axis=1)
                out += [(cluster, ids[x], sizes[x]) for x in np.flatnonzero(near)]
        columns = list(zip(*out, strict=True)) or [[]] * 3
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["cluster", "node", "n_shingles"])

    signed = clusters.join(sets.select("node", "signature"), "node")
    return _by_group(_in_blocks(signed, F.lit(1), BLOCK_ROWS)).mapInArrow(
        collide, "cluster long, node long, n_shingles long").distinct()


def spanning_links(sets: list[np.ndarray], signatures: np.ndarray, sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever the similar pairs connect, as positions. Pairs count
    when their signatures collide often enough and their sets reach the similarity;
    with two ``sides``, only pairs across them are looked at."""
    near = colliding_pairs(signatures, sides)
    sizes = np.array([len(s) for s in sets])
    at = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(ids.max() + 1, bool)
    label, found = np.arange(len(sets)), []
    for x in np.argsort(-near.sum(axis=1), kind="stable"):
        others = np.flatnonzero(near[x] & (label != label[x]))
        if not len(others):
            continue
        mine = ids[at[x]:at[x + 1]]
        mark[mine] = True
        common = np.array([np.count_nonzero(mark[ids[at[y]:at[y + 1]]]) for y in others])
        mark[mine] = False
        for y in others[100 * common >= percent * (sizes[x] + sizes[others] - common)]:
            if label[y] != label[x]:
                found.append((int(x), int(y)))
                label[label == label[y]] = label[x]
    return found


def _links(members: DataFrame, sets: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Confirmed links ``(a, b)`` between the sets inside all clusters."""
    def link(batches):
        def rows():
            for batch in batches:
                key = zip(*(batch[c].to_pylist() for c in ("cluster", "i", "j")), strict=True)
                wanted = zip(batch["set_a"].to_pylist(), batch["set_b"].to_pylist(), strict=True)
                for k, node, block, want, s in zip(key, batch["node"].to_pylist(), batch["block"].to_pylist(), wanted,
                                                   text_sets(batch["text"], size), strict=True):
                    if set_hash(s) == want:  # a repeated id also brings its other texts
                        yield k, node, block, s

        a, b = [], []
        for _, group in groupby(rows(), key=lambda r: r[0]):
            _, ids, sides, sets = zip(*{r[1]: r for r in group}.values(), strict=True)
            if len(ids) < 2:
                continue
            low = np.array([(s[:, None] * MULTIPLIERS).min(axis=0) for s in sets]) >> U64(32)
            for x, y in spanning_links(list(sets), low.astype(np.uint32), np.array(sides), percent):
                a.append(ids[x])
                b.append(ids[y])
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    named = members.join(sets.select("node", "doc_id", "set_a", "set_b"), "node")
    blocks = _in_blocks(named, F.col("n_shingles") + 500, BLOCK_SHINGLES)
    # The members grow with the input, so they are never sent whole to every task.
    return _by_group(blocks.join(texts.hint("merge"), "doc_id")).mapInArrow(link, "a long, b long")


def near_duplicates(docs: DataFrame, words_per_shingle: int = 5, percent: int = 80) -> DataFrame:
    """``(doc_id, n_shingles, component_id, kept, text_key)`` for every document.

    Two documents are linked when 100 * common >= ``percent`` * all of their distinct
    shingles, runs of ``words_per_shingle`` lower-cased words (a shorter text is one
    run). ``component_id`` is the smallest ``doc_id`` reachable over links, and that
    document alone is ``kept``. Null and empty texts, and texts without words, have no
    shingles, link with nothing and are kept; so do rows without a ``doc_id``, whose
    ``component_id`` is null. A repeated ``doc_id`` gives a row each time, judged by that
    row's text, which :func:`text_key` names. Columns other than ``doc_id`` and ``text`` are ignored. An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    ship_package()
    run = new_run_dir(spark, "near_duplicates")
    sketches(docs, words_per_shingle).write.parquet(f"{run}/sketches")
    sketch = spark.read.parquet(f"{run}/sketches")
    same = ["n_shingles", "set_a", "set_b"]
    groups = (sketch.where("n_shingles > 0").groupBy(*same)
              .agg(F.min(F.struct("doc_id", "signature")).alias("first")))
    # Sets are numbered, as one id may stand for several texts. Stored once, so the numbers stay.
    groups.select(*same, "first.*", F.monotonically_increasing_id().alias("node")).write.parquet(f"{run}/sets")
    sets = spark.read.parquet(f"{run}/sets")
    _colliding_members(_clusters(_postings(sets, _posting_lengths(sets))), sets).write.parquet(f"{run}/members")
    links = _links(spark.read.parquet(f"{run}/members"), sets, docs, words_per_shingle, percent)
    component = connected_components(links)
    placed = sets.join(component, "node", "left").select(*same, "doc_id", F.coalesce("component", "node").alias("group"))
    names = placed.groupBy("group").agg(F.min("doc_id").alias("component"))
    class_of = placed.join(names, "group").select(*same, "component")
    return (sketch.drop("signature").join(class_of, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"), "text_key")
            .select("doc_id", "n_shingles", "component_id", F.col("component_id").eqNullSafe(F.col("doc_id")).alias("kept"), "text_key"))
