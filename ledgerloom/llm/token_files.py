"""Write a corpus as packed token-id files in document order, and read them back."""

from __future__ import annotations

import uuid
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import by_bytes
from ledgerloom.llm.packed_ids import PackedReader, PackedWriter
from ledgerloom.llm.word_encoder import WordEncoder, strings
from ledgerloom.session import checkpoint_root


def file_system(path: str) -> tuple[pafs.FileSystem, str]:
    """The file system of a path or URI and the path within it."""
    return pafs.FileSystem.from_uri(path if "://" in path else "file://" + path.removeprefix("file:"))


def write_token_files(documents: DataFrame, folder: str, tokenizer_file: str, end_id: int,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every text, append ``end_id``, and write all ids to files in ascending document order.

    Each task writes one file (format: ``packed_ids``) under a name of its own, so a repeated
    task never touches another's file; only files in the returned table belong to the
    corpus. Null texts count as empty and give the end id alone. Documents without an id
    come first; rows with equal ids are ordered by text. Other columns are ignored.

    Returns one row per file in order: ``shard``, ``path``, ``documents``, ``ids`` and
    ``start``, the number of ids in all files before it.
    """
    spark = documents.sparkSession
    encoder = spark.sparkContext.broadcast(WordEncoder.from_file(tokenizer_file))
    folder = folder.rstrip("/")

    def run(batches):
        shard = TaskContext.get().partitionId()
        name = f"{folder}/ids-{shard:06d}-{uuid.uuid4().hex}.pfor"
        writer = stream = None
        for batch in by_bytes(batches, "text"):
            if writer is None:
                system, path = file_system(name)
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                stream = system.open_output_stream(path)
                writer = PackedWriter(stream)
            ids, counts = encoder.value.encode(strings(batch.column("text")), end_id)
            writer.add(batch.column("doc").to_pylist(), ids, counts)
        if writer:
            writer.finish()
            stream.close()
            yield pa.RecordBatch.from_pylist([{"shard": shard, "path": name, "documents": len(writer.docs), "ids": writer.ids}])

    ordered = (documents.select(F.col(id_column).cast("long").alias("doc"), F.col(text_column).cast("string").alias("text"))
               .repartitionByRange("doc").sortWithinPartitions("doc", "text"))
    checkpoint_root(spark)
    files = ordered.mapInArrow(run, "shard long, path string, documents long, ids long").checkpoint()
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, and the checksum is that of the
    document's ids as little-endian 32-bit integers.
    """

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, path = file_system(row["path"])
                with system.open_input_file(path) as f:
                    rows = [(doc, row["start"] + at, len(ids), zlib.crc32(np.ascontiguousarray(ids)))
                            for doc, at, ids in PackedReader(f).documents()]
                for a in range(0, len(rows), 50_000):
                    columns = zip(*rows[a : a + 50_000], strict=True)
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns],
                                                     ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return files.select("path", "start").repartition(tasks).mapInArrow(
        run, "doc_id long, start long, n_tokens long, ids_crc32 long")
