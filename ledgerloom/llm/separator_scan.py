"""Count the tokens of every document in flat token files that have no index.

A file is a row of ids in which an end-of-document id closes each document. Files are read in
blocks of equal size by many tasks, so one large file is no bottleneck. A block knows where its
separators stand; a prefix scan over one summary row per block supplies what came before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.batches import by_bytes
from ledgerloom.llm.token_files import file_system
from ledgerloom.llm.word_encoder import WordEncoder, strings
from ledgerloom.session import checkpoint_root


#: Closes a document; larger than any id of the vocabulary, so that no text can produce it.
END_ID = 65_535


def write_flat_files(documents: DataFrame, folder: str, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write all documents' ids to files without an index, in two bytes each; null texts count as empty.

    Each task writes one file. Returns ``path``, ``document`` (its number in the file) and the id of every document.
    """
    spark = documents.sparkSession
    checkpoint_root(spark)
    encoder = spark.sparkContext.broadcast(WordEncoder.from_file(tokenizer_file))
    rows = documents.select(F.col(id_column).alias("doc"), F.col(text_column).cast("string").alias("text"))

    def run(batches):
        name, stream, n = f"{folder}/{uuid.uuid4().hex}.u16", None, 0
        for batch in by_bytes(batches, "text", 4 << 20):
            if stream is None:
                system, path = file_system(name)
                system.create_dir(path.rsplit("/", 1)[0], recursive=True)
                stream = system.open_output_stream(path)
            ids, sizes = encoder.value.encode(strings(batch.column("text")), END_ID)
            if np.count_nonzero(ids >= END_ID) != len(sizes):
                raise ValueError("the vocabulary doesn't fit two bytes an id")
            stream.write(ids.astype("<u2").tobytes())
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(sizes)), pa.array(range(n, n + len(sizes)), pa.int64()), batch.column("doc")],
                                             ["path", "document", "doc"])
            n += len(sizes)
        if stream:
            stream.close()

    kind = rows.schema["doc"].dataType.simpleString()
    return rows.mapInArrow(run, f"path string, document long, doc {kind}").withColumnRenamed("doc", id_column).checkpoint()


def count_document_tokens(spark: SparkSession, paths: Iterable[str], end_id: int = END_ID, id_type: str = "<u2",
                          block_ids: int = 1 << 22) -> DataFrame:
    """One row per document: ``path``, ``document`` (its number in the file), ``start``, ``n_tokens`` and ``complete``.

    ``start`` and ``n_tokens`` count ids; the end id belongs to the document it closes. Ids after a
    file's last separator are a document with ``complete`` false. Empty files give no rows. A file
    that doesn't hold a whole number of ids is an error.
    """
    width = np.dtype(id_type).itemsize
    sizes = []
    for path in paths:
        system, inner = file_system(path)
        size = system.get_file_info(inner).size
        if size % width:
            raise ValueError(f"{path} does not hold a whole number of {width}-byte ids")
        sizes.append((path, size // width))

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                system, inner = file_system(row["path"])
                begin, total = row["block"] * block_ids, row["total"]
                with system.open_input_file(inner) as f:
                    f.seek(begin * width)
                    ids = np.frombuffer(f.read(min(block_ids, total - begin) * width), dtype=id_type)
                ends = np.flatnonzero(ids == end_id) + begin + 1
                open_end = begin + len(ids) == total and (not len(ends) or ends[-1] != total)
                stops = np.append(ends, total) if open_end else ends
                n = len(stops)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([row["path"]] * n, pa.string()), pa.array(np.full(n, row["block"])), pa.array(np.arange(n)),
                     pa.array(stops), pa.array([None, *stops[:-1].tolist()][:n], pa.int64()),
                     pa.array(np.arange(n) < len(ends))], ["path", "block", "k", "stop", "before", "complete"])

    checkpoint_root(spark)
    blocks = (spark.createDataFrame(sizes, "path string, total long").where("total > 0")
              .select("path", "total", F.explode(F.sequence(F.lit(0), F.floor((F.col("total") - 1) / block_ids))).alias("block"))
              .repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))))
    found = blocks.mapInArrow(run, "path string, block long, k long, stop long, before long, complete boolean").checkpoint()
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (found.groupBy("path", "block").agg(F.max("stop").alias("last"), F.count("*").alias("n"))
               .select("path", "block", F.coalesce(F.max("last").over(earlier), F.lit(0)).alias("carry"),
                       F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))
    start = F.coalesce("before", "carry")
    return found.join(carried, ["path", "block"]).select(
        "path", (F.col("first") + F.col("k")).alias("document"), start.alias("start"), (F.col("stop") - start).alias("n_tokens"), "complete")
