"""Join of texts whose sets of word n-grams are similar, as classes of linked documents.

Equal sets are one node. Every set's parity sketch gives join keys (see
``parity_sketch``); sets that share no key can't link. A set must share at least as many
keys as the pigeonhole argument leaves, or it takes no further part, which settles nearly
all documents without looking at any pair. The others gather around the smallest set of
each key, where their exact n-gram sets are compared; only a spanning set of links leaves
a group, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.batches import by_bytes, texts
from ledgerloom.llm.parity_sketch import cell_keys
from ledgerloom.llm.shingles import WordHasher, mix, shingle_sets
from ledgerloom.operators.components import connected_components
from ledgerloom.session import checkpoint_root, stored

#: n-grams that one task compares at a time; larger groups are dealt to several tasks.
GROUP_TOKENS = 4_000_000
#: Bits by which join keys are shortened, since most of the disk goes to them. Sets that meet by chance are told apart later.
SPARED_BITS = np.uint64(16)
#: Sets that a task remembers to have sent.
KNOWN_SETS = 500_000
#: Sets still in question up to which their keys (16 bytes each) go to all executors, so that no text is shuffled.
BROADCAST_COPIES = 2_000_000


def _set_id(tokens: np.ndarray) -> int:
    """One number for a set, whatever its size."""
    return int(mix(np.sum(mix(tokens + np.uint64(len(tokens))), keepdims=True)).view(np.int64)[0])


def _each_chunk(batches: Iterable[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    hasher = WordHasher()
    for batch in by_bytes(batches, "text"):
        yield batch, shingle_sets(hasher, texts(batch, "text"), width)


def _describe(width: int):
    def run(batches):
        for batch, sets in _each_chunk(batches, width):
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("copy"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([_set_id(s) if len(s) else None for s in sets], pa.int64())],
                ["row", "copy", "size", "set_id"])

    return run


def _sketch(width: int, percent: int):
    def run(batches):
        sent: set[int] = set()  # a task sends each set's keys once, however many copies it meets
        for _, sets in _each_chunk(batches, width):
            new = {i: s for s in sets if len(s) and (i := _set_id(s)) not in sent}
            sets = list(new.values())
            sent = (sent if len(sent) < KNOWN_SETS else set()) | new.keys()
            rows, keys, bands, least = cell_keys(sets, percent)
            ids = np.array([_set_id(s) if len(s) else 0 for s in sets], dtype=np.int64)
            for a in range(0, len(rows), 200_000):
                part = slice(a, a + 200_000)
                yield pa.RecordBatch.from_arrays(
                    [pa.array((keys[part] >> SPARED_BITS).view(np.int64)), pa.array(ids[rows[part]]),
                     pa.array(bands[part].astype(np.int16)), pa.array(least[part].astype(np.int32))],
                    ["key", "set_id", "band", "least"])

    return run


def _shared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by key and set, keep one per set of the keys that several sets have.

    Only the last row of a batch waits for the next one, however often its key occurs.
    """
    wait, known = None, False
    for batch in batches:
        rows = pa.Table.from_batches([batch] if wait is None else [wait, batch]).combine_chunks()
        key, own = rows.column("key").to_numpy(), rows.column("set_id").to_numpy()
        new = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (own[1:] != own[:-1]))))
        same = key[new][1:] == key[new][:-1]
        keep = np.concatenate(([known], same)) | np.concatenate((same, [False]))
        yield from rows.take(new[:-1][keep[:-1]]).to_batches()
        wait, known = rows.take(new[-1:]).combine_chunks().to_batches()[0], bool(keep[-1])
    if known:
        yield wait


def _tokens(width: int):
    def run(batches):
        for batch, sets in _each_chunk(batches, width):
            yield pa.RecordBatch.from_arrays(
                [batch.column("set_id"), pa.array([s.tobytes() for s in sets], pa.binary())], ["set_id", "tokens"])

    return run


class _Forest:
    """Union-find over positions."""

    def __init__(self, n: int) -> None:
        self.up = list(range(n))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = self.up[self.up[i]]
            i = self.up[i]
        return i

    def join(self, i: int, j: int) -> bool:
        i, j = self.root(i), self.root(j)
        self.up[max(i, j)] = min(i, j)
        return i != j


def _links(percent: int):
    """Compare the sets of one group; probes meet every member, and the first row's class needs no probe."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("probe", "descending"), ("set_id", "ascending")])
        ids = table.column("set_id").to_numpy()
        head = table.column("head")[0].as_py()
        probes = int(np.sum(table.column("probe").to_numpy(zero_copy_only=False)))
        sets = [np.frombuffer(x, dtype=np.uint64) for x in table.column("tokens").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        owner = np.repeat(np.arange(len(sets)), sizes)
        values, where = np.unique(np.concatenate(sets), return_inverse=True)
        order = np.argsort(where, kind="stable")
        holders, begin = owner[order], np.searchsorted(where[order], np.arange(len(values) + 1))
        at = np.concatenate(([0], np.cumsum(sizes)))
        forest, found = _Forest(len(sets)), []
        first = int(np.flatnonzero(ids == head)[0]) if head in ids else None
        for i in ([first] if first is not None else []) + [i for i in range(probes) if i != first]:
            if first is not None and i != first and forest.root(i) == forest.root(first):
                continue
            mine = where[at[i] : at[i + 1]]
            spans = begin[mine + 1] - begin[mine]
            places = np.arange(spans.sum()) + np.repeat(begin[mine] - np.cumsum(spans) + spans, spans)
            common = np.bincount(holders[places], minlength=len(sets))
            near = np.flatnonzero(100 * common >= percent * (sizes[i] + sizes - common))
            found += [(ids[i], ids[j]) for j in near.tolist() if forest.join(i, j)]
        apart = [i for i in range(len(ids)) if first is None or forest.root(i) != forest.root(first)]
        a = [x for x, _ in found] + [ids[i] for i in apart]
        b = [y for _, y in found] + [None] * len(apart)
        return pa.table({"head": pa.array([head] * len(a), pa.int64()), "a": pa.array(a, pa.int64()),
                         "b": pa.array(b, pa.int64())})

    return run


def _compare(groups: DataFrame, percent: int) -> DataFrame:
    return groups.groupBy("head", "part", "probe_part").applyInArrow(_links(percent), "head long, a long, b long")


def linked_sets(documents: DataFrame, described: DataFrame, width: int, percent: int) -> DataFrame:
    """Edges (a, b) between the set ids of ``described`` that span every class of linked sets."""
    columns = "key long, set_id long, band short, least int"
    met = stored(documents.select("text").mapInArrow(_sketch(width, percent), columns).repartition("key")
                 .sortWithinPartitions("key", "set_id").mapInArrow(_shared, columns), "shared-keys")
    able = (met.groupBy("set_id", "band").agg(F.count("*").alias("n"), F.first("least").alias("least"))
            .where("n >= least").select("set_id", "band"))
    met = met.join(able, ["set_id", "band"]).select("key", "set_id")
    heads = met.groupBy("key").agg(F.min("set_id").alias("head"), F.max("set_id").alias("hi")).where("head < hi")
    around = stored(met.join(heads.select("key", "head"), "key").select("head", "set_id").distinct(), "groups")

    one_copy = stored(described.join(around.select("set_id").distinct(), "set_id")
                      .groupBy("set_id").agg(F.min("copy").alias("copy")), "copies")
    if one_copy.count() <= BROADCAST_COPIES:
        one_copy = F.broadcast(one_copy)
    sets = stored(documents.select("copy", "text").join(one_copy, "copy").select("set_id", "text")
                  .mapInArrow(_tokens(width), "set_id long, tokens binary").dropDuplicates(["set_id"]), "sets")
    members = around.join(sets, "set_id")

    sizes = (around.join(sets.select("set_id", (F.octet_length("tokens") / 8).alias("n")), "set_id")
             .groupBy("head").agg(F.ceil(F.sum("n") / GROUP_TOKENS).cast("int").alias("parts")))
    dealt = members.join(sizes, "head").withColumn(
        "part", F.when(F.col("set_id") == F.col("head"), F.sequence(F.lit(0), F.col("parts") - 1))
        .otherwise(F.array(F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int"))))
    near = stored(_compare(dealt.select("head", "set_id", "tokens", F.explode("part").alias("part"),
                                        F.lit(0).alias("probe_part"), F.lit(True).alias("probe")), percent), "links")

    # In a group dealt to several tasks, sets that aren't linked to its head yet still have to meet the other parts.
    split = sizes.where("parts > 1")
    far = (near.where("b is null").select("head", F.col("a").alias("set_id")).distinct().join(split, "head")
           .join(sets, "set_id"))
    loads = far.groupBy("head").agg(F.ceil(F.sum(F.octet_length("tokens")) / 8 / GROUP_TOKENS).cast("int").alias("loads"))
    probes = far.join(loads, "head").select(
        "head", "set_id", "tokens", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"),
        F.pmod(F.xxhash64("set_id"), F.col("loads")).cast("int").alias("probe_part"), F.lit(True).alias("probe"))
    others = (members.join(split, "head").join(loads, "head").select(
        "head", "set_id", "tokens", F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int").alias("part"),
        F.explode(F.sequence(F.lit(0), F.col("loads") - 1)).alias("probe_part"), F.lit(False).alias("probe")))
    across = _compare(probes.unionAll(others), percent)
    return near.where("b is not null").select("a", "b").unionAll(across.where("b is not null").select("a", "b"))


def ngram_jaccard_join(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents whose sets of ``width``-word shingles link, directly or through others.

    Two documents link when their sets' Jaccard similarity is at least ``percent`` per cent,
    counted exactly on whole texts. Words are runs of characters other than ASCII white
    space, with A-Z lower-cased. A text of fewer than ``width`` words has one shingle, the
    whole sequence; null, empty or blank texts have none and link with nothing.

    Returns one row per input row: the id, ``n_shingles`` and ``component_id``, the
    smallest id in its class, itself included. Rows with equal ids stay separate rows of
    the same document. A null id is kept, and is never a class's smallest id unless
    all are null. An empty table gives an empty result; other columns are ignored.
    """
    checkpoint_root(documents.sparkSession)
    rows = documents.select(F.col(id_column).alias("row"), F.col(text_column).cast("string").alias("text"),
                            F.xxhash64(id_column, text_column).alias("copy"))
    kind = rows.schema["row"].dataType.simpleString()
    described = stored(rows.mapInArrow(_describe(width), f"row {kind}, copy long, size long, set_id long"), "described")
    links = linked_sets(rows, described, width, percent)
    classes = connected_components(links)
    with_class = (described.join(classes.withColumnRenamed("node", "set_id"), "set_id", "left")
                  .withColumn("class", F.coalesce("component", "set_id")))
    least = with_class.where("class is not null").groupBy("class").agg(F.min("row").alias("least"))
    return with_class.join(least, "class", "left").select(
        F.col("row").alias(id_column), F.col("size").alias("n_shingles"),
        F.coalesce("least", "row").alias("component_id"))
