"""Packed token files: round trips, and equality with the tokenizer's own output."""

import io
import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerloom.llm.packed_ids import PackedReader, PackedWriter
from ledgerloom.llm.token_files import read_token_files, write_token_files
from ledgerloom.session import scratch_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.mark.parametrize("top", [1, 2, 300, 50_257, 2**32])
def test_round_trip_and_random_access(top):
    rng = np.random.default_rng(top)
    counts = np.array([1, 0, 5000, 1, 3, 1023, 1, 2048, 7])
    ids = rng.integers(0, top, counts.sum(), dtype=np.uint64)
    ids[rng.random(len(ids)) < 0.97] //= 50
    ids = ids.astype(np.uint32)
    out = io.BytesIO()
    writer = PackedWriter(out)
    writer.add([1, 2, None], ids[:5001], counts[:3])
    writer.add([4, 5, 6, 7, 8, -9], ids[5001:], counts[3:])
    writer.finish()
    reader = PackedReader(pa.BufferReader(out.getvalue()))
    assert reader.docs == [1, 2, None, 4, 5, 6, 7, 8, -9]
    assert np.array_equal(np.concatenate([x for _, _, x in reader.documents(run=2000)]), ids)
    for a, b in rng.integers(0, len(ids) + 1, (50, 2)).tolist():
        assert np.array_equal(reader.read(a, b), ids[a:b])


def test_memory_does_not_grow_with_the_ids_at_hand():
    ids, counts = np.arange(1 << 21, dtype=np.uint32) % 50_000, np.full(1 << 11, 1 << 10)
    out = io.BytesIO()
    tracemalloc.start()
    writer = PackedWriter(out)
    writer.add(list(range(len(counts))), ids, counts)
    writer.finish()
    most_written = tracemalloc.get_traced_memory()[1]
    reader = PackedReader(pa.BufferReader(out.getvalue()))
    tracemalloc.reset_peak()
    before = tracemalloc.get_traced_memory()[0]
    assert sum(len(x) for _, _, x in reader.documents()) == len(ids)
    most_read = tracemalloc.get_traced_memory()[1] - before
    tracemalloc.stop()
    assert most_written < 5 * ids.nbytes
    assert most_read < 2 * ids.nbytes


def test_files_hold_the_tokenizers_ids(spark):
    texts = ["The cat sat on the mat, twice.", None, "", "  two  spaces \n here ", "É ñ 12½ it's <|endoftext|>!", "same", "same",
             "word " * 5000]
    rows = [(i * 7 % 8, t, "x", 1) for i, t in enumerate(texts)] + [(None, "no id", None, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, shard string, ids int").repartition(4)
    files = write_token_files(df, scratch_path(spark, "ids"), TOKENIZER, 0)
    got = [tuple(r) for r in read_token_files(files).orderBy("start").collect()]
    tokenizer, start, expected = Tokenizer.from_file(TOKENIZER), 0, []
    for doc, text, *_ in sorted(rows, key=lambda r: -1 if r[0] is None else r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc, start, len(ids), zlib.crc32(np.array(ids, dtype="<u4").tobytes())))
        start += len(ids)
    assert got == expected


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, text string")
    files = write_token_files(df, scratch_path(spark, "ids"), TOKENIZER, 0)
    assert read_token_files(files).collect() == []
