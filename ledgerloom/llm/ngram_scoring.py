"""Score documents by cross-entropy difference between two token pair models.

A target model learns from chosen documents and a background model from all of them. Both share the
tokenizer's vocabulary and the same smoothing: the probability of a token after another is that of
the pair's counts, drawn towards the token's own share. A document's score is its mean loss per
token under the target model minus that under the background model.

Every text is encoded once, into its distinct token pairs. Pair counts grow with the corpus and never
meet in one place: pairs are dealt to buckets by hash, and a text's pairs meet their counts there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import by_bytes
from ledgerloom.llm.word_encoder import WordEncoder, strings
from ledgerloom.session import checkpoint_root, scratch_path

#: Pairs of all texts that one task judges at a time, about.
BUCKET_PAIRS = 6_000_000
#: Different pairs that a task counts before it passes them on.
HELD_PAIRS = 3_000_000
#: Ids of the vocabulary, and the one that stands before a text's first token. A pair fits 32 bits.
VOCABULARY, START = 1 << 16, (1 << 16) - 1
#: Weight of a token's own share against the counts of the pair.
SMOOTHING = 10.0
#: Columns of pair counts: a bucket's pairs with their counts, and the number of texts that have them.
COUNTS = ["bucket", "size", "pairs", "n_all", "n_target", "uses"]
#: Columns of a block's losses in one bucket: its number of texts there, their rows and their sums.
LOSSES = ["block", "size", "rows", "losses"]
#: Target ids up to which they go to all executors, so that no text is shuffled.
BROADCAST_IDS = 2_000_000


def _packed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of numbers that end at ``ends``, as binary values."""
    offsets = np.concatenate(([0], ends)) * values.itemsize
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(values))])


def _squeezed(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Runs of numbers as compressed binary values, byte by byte, since high bytes are alike."""
    return pa.array([pa.compress(values[a:b].view(np.uint8).reshape(b - a, -1).T.tobytes(), "zstd", asbytes=True)
                     for a, b in zip([0, *ends[:-1].tolist()], ends.tolist(), strict=True)], pa.binary())


def _expanded(table, name: str) -> np.ndarray:
    """All numbers of a column of compressed runs; ``size`` has their lengths."""
    kind = np.dtype("<u4" if name == "pairs" else "<i8")
    runs = [np.frombuffer(pa.decompress(x, n * kind.itemsize, "zstd", asbytes=True), np.uint8).reshape(kind.itemsize, n).T.tobytes()
            for x, n in zip(table.column(name).to_pylist(), table.column("size").to_pylist(), strict=True)]
    return np.frombuffer(b"".join(runs), dtype=kind)


def _flat(column, kind: str) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def _sizes(column) -> np.ndarray:
    return np.array([len(x) for x in column.to_pylist()], dtype=np.int64) // 4


def _bucket(pairs: np.ndarray, buckets: int) -> np.ndarray:
    mixed = (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    return (mixed % np.uint64(buckets)).astype(np.int32)


def _summed(pairs: np.ndarray, *counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair once, in order, with its summed counts."""
    distinct, place = np.unique(pairs, return_inverse=True)
    return distinct, *(np.bincount(place, c, len(distinct)).astype(np.int64) for c in counts)


def _list_pairs(encoder):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            ids, sizes = encoder.value.encode(strings(batch.column("text")), START)
            before = np.concatenate(([START], ids[:-1])).astype(np.uint64)
            text = np.repeat(np.arange(len(sizes), dtype=np.uint64), sizes)
            inner = ids != START
            keys, n = np.unique((text << np.uint64(32) | before << np.uint64(16) | ids.astype(np.uint64))[inner], return_counts=True)
            ends = np.searchsorted(keys, np.arange(1, len(sizes) + 1, dtype=np.uint64) << np.uint64(32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("row", "doc", "wanted")), pa.array(sizes - 1, pa.int64()),
                 _packed(keys.astype(np.uint32), ends), _packed(n.astype(np.uint32), ends)],
                ["row", "doc", "wanted", "n_tokens", "pairs", "n"])

    return run


def _count_pairs(buckets: int):
    """Counts of a task's pairs in all texts and in target texts, and ``uses``, the number of texts that have them, by bucket."""

    def rows(pairs, n_all, n_target, uses) -> pa.RecordBatch:
        bucket = _bucket(pairs, buckets)
        order = np.argsort(bucket, kind="stable")
        which, begins = np.unique(bucket[order], return_index=True)
        ends = np.append(begins[1:], len(order))
        return pa.RecordBatch.from_arrays(
            [pa.array(which), pa.array(ends - begins), *(_squeezed(x[order], ends) for x in (pairs, n_all, n_target)),
             pa.array(np.add.reduceat(uses[order], begins))], COUNTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = (np.zeros(0, np.uint32), *[np.zeros(0, np.int64)] * 3)
        for batch in by_bytes(batches, "pairs", 8 << 20):
            pairs, n = _flat(batch.column("pairs"), "<u4"), _flat(batch.column("n"), "<u4").astype(np.int64)
            wanted = np.repeat(batch.column("wanted").to_numpy(zero_copy_only=False), _sizes(batch.column("pairs")))
            held = _summed(*map(np.concatenate, zip(held, (pairs, n, n * wanted, np.ones_like(n)), strict=True)))
            if len(held[0]) > HELD_PAIRS:
                yield rows(*held)
                held = tuple(x[:0] for x in held)
        if len(held[0]):
            yield rows(*held)

    return run


def _merge(parts: pa.Table) -> pa.Table:
    """One row with the whole counts of a bucket."""
    found = _summed(*(_expanded(parts, c) for c in ("pairs", "n_all", "n_target")))
    end = np.array([len(found[0])])
    return pa.table([parts.column("bucket")[:1], pa.array(end), *(_squeezed(x, end) for x in found),
                     pa.array([sum(parts.column("uses").to_pylist())])], COUNTS)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each token follows another (``own``) and is followed (``context``), in all and in target texts."""
    total = np.zeros((4, VOCABULARY))
    for batch in batches:
        pairs, *counts = (_expanded(batch, c) for c in ("pairs", "n_all", "n_target"))
        total += [np.bincount(t, c, VOCABULARY) for t in (pairs & 0xFFFF, pairs >> 16) for c in counts]
    at = np.flatnonzero(total.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(at)] + [pa.array(t[at].astype(np.int64)) for t in total],
                                     ["token", "own_all", "own_target", "context_all", "context_target"])


def _deal(buckets: int):
    """The pairs of a block of texts, one row for each bucket; ``rows`` and ``sizes`` tell whose pairs follow each other.

    A block is named after its first text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "pairs", 8 << 20):
            pairs, n = _flat(batch.column("pairs"), "<u4"), _flat(batch.column("n"), "<u4")
            text = np.repeat(np.arange(batch.num_rows), _sizes(batch.column("pairs")))
            group = _bucket(pairs, buckets).astype(np.int64) * batch.num_rows + text
            order = np.argsort(group, kind="stable")
            which, begins, sizes = np.unique(group[order], return_index=True, return_counts=True)
            bucket, first = np.unique(which // max(batch.num_rows, 1), return_index=True)
            last = np.append(first[1:], len(which))[: len(first)]
            ends = np.append(begins, len(order))[last]
            rows = batch.column("row").to_numpy()[which % max(batch.num_rows, 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(bucket.astype(np.int32)), pa.array([batch.column("row")[0].as_py()] * len(bucket), pa.int64()),
                 _packed(rows, last), _packed(sizes.astype(np.uint32), last), _packed(pairs[order], ends), _packed(n[order], ends)],
                ["bucket", "block", "rows", "sizes", "pairs", "n"])

    return run


def _judge(tokens):
    """Each text's sum of loss differences over its pairs in one bucket, one row a block of texts."""

    def run(texts: pa.Table, model: pa.Table) -> pa.Table:
        if not len(texts):
            return pa.table([pa.array([], kind) for kind in (pa.int64(), pa.int64(), pa.binary(), pa.binary())], LOSSES)
        pairs, n = _flat(texts.column("pairs"), "<u4"), _flat(texts.column("n"), "<u4")
        at = np.searchsorted(_expanded(model, "pairs"), pairs)
        loss = np.zeros(len(pairs))
        for name, sign in (("n_all", 1), ("n_target", -1)):
            share, context = tokens.value[name]
            seen = _expanded(model, name)[at]
            loss += sign * np.log((seen + SMOOTHING * share[pairs & 0xFFFF]) / (context[pairs >> 16] + SMOOTHING))
        rows, sizes = _flat(texts.column("rows"), "<i8"), _flat(texts.column("sizes"), "<u4")
        sums = np.bincount(np.repeat(np.arange(len(rows)), sizes), loss * n, len(rows))
        texts_of = np.array([len(x) // 8 for x in texts.column("rows").to_pylist()])
        ends = np.cumsum(texts_of)
        return pa.table([texts.column("block"), pa.array(texts_of), _squeezed(rows, ends), _squeezed(sums, ends)], LOSSES)

    return run


def _add_up(parts: pa.Table) -> pa.Table:
    """The whole loss difference of every text of a block, from those of all buckets."""
    rows, place = np.unique(_expanded(parts, "rows"), return_inverse=True)
    return pa.table({"row": rows, "loss": np.bincount(place, _expanded(parts, "losses").view("<f8"), len(rows))})


def score_by_cross_entropy(documents: DataFrame, target: DataFrame, tokenizer_file: str,
                           id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text; ``target`` lists the ids of the documents that the target model learns from.

    Returns the id, ``n_tokens`` and ``difference`` per input row: the mean loss of the text's tokens under the
    target model minus that under the background model. Low scores mean text like the target. Target
    documents are judged by a model that knows them. Null or empty texts score null. Without target
    documents that model knows nothing, and all tokens are equally likely to it. Other columns are
    ignored. The tokenizer's ids must stay below 65,535.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    chosen = target.select(F.col(id_column).alias("doc"), F.lit(True).alias("wanted")).where("doc is not null").distinct().checkpoint()
    if chosen.count() <= BROADCAST_IDS:
        chosen = F.broadcast(chosen)
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))
    rows = rows.join(chosen, "doc", "left").select("row", "doc", "text", F.coalesce("wanted", F.lit(False)).alias("wanted"))
    encoder = spark.sparkContext.broadcast(WordEncoder.from_file(tokenizer_file))
    path, kind = scratch_path(spark, "token-pairs"), rows.schema["doc"].dataType.simpleString()
    (rows.mapInArrow(_list_pairs(encoder), f"row long, doc {kind}, wanted boolean, n_tokens long, pairs binary, n binary")
     .write.option("compression", "zstd").parquet(path))
    texts = spark.read.parquet(path)

    total = texts.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    buckets = 1 + total // BUCKET_PAIRS
    packed = "bucket int, size long, pairs binary, n_all binary, n_target binary, uses long"
    model = texts.mapInArrow(_count_pairs(buckets), packed).groupBy("bucket").applyInArrow(_merge, packed).checkpoint()
    # One row a token of the vocabulary, at most.
    found = model.mapInArrow(_count_tokens, "token long, own_all long, own_target long, context_all long, context_target long").groupBy("token").agg(
        *(F.sum(f"{a}_{b}").alias(f"{a}_{b}") for a in ("own", "context") for b in ("all", "target"))).toPandas()
    known = {}
    for name in ("all", "target"):
        own, context = np.zeros(VOCABULARY), np.zeros(VOCABULARY)
        own[found["token"]], context[found["token"]] = found[f"own_{name}"], found[f"context_{name}"]
        known[f"n_{name}"] = ((own + 1) / (own.sum() + VOCABULARY), context)
    tokens = spark.sparkContext.broadcast(known)

    # A pair that most texts have makes its bucket large; such buckets are dealt to several tasks.
    model = model.withColumn("parts", F.ceil(F.col("uses") / BUCKET_PAIRS).cast("int"))
    # There is one bucket for every BUCKET_PAIRS tokens, so their numbers of parts fit every executor.
    parts = F.broadcast(model.select("bucket", "parts"))
    dealt = (texts.mapInArrow(_deal(buckets), "bucket int, block long, rows binary, sizes binary, pairs binary, n binary").join(parts, "bucket")
             .withColumn("part", F.pmod(F.xxhash64("rows"), "parts").cast("int")).drop("parts"))
    counts = model.select("bucket", "size", "pairs", "n_all", "n_target", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # A text has a sum in nearly every bucket. These stay packed by block until they are added up, so rows grow with the texts alone.
    losses = (dealt.groupBy("bucket", "part").cogroup(counts.groupBy("bucket", "part"))
              .applyInArrow(_judge(tokens), "block long, size long, rows binary, losses binary")
              .groupBy("block").applyInArrow(_add_up, "row long, loss double"))
    return texts.select("row", "doc", "n_tokens").join(losses, "row", "left").select(
        F.col("doc").alias(id_column), "n_tokens", F.when(F.col("n_tokens") > 0, F.col("loss") / F.col("n_tokens")).alias("difference"))
