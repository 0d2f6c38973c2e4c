"""Find passages of benchmark items in documents, with DataFrame functions only.

Windows as long as an item are cut where a document shares a run of five words with one,
in line with the run's place in the item; other windows have nothing in common with any
item. An edit inside a passage costs at least five shingles on either side, so similar
windows share many shingles in a row, and looking at every few words of a document finds them. Windows and items get SimHash fingerprints over their five-word shingles, each
of which weighs one, or two if its words are long. Fingerprints within ``RADIUS`` bits of each other
agree in one of eight 8-bit blocks up to two bits, so joining blocks with the items'
neighbouring values misses none of them. The exact weighted Jaccard similarity of the
shingles then decides.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH = 5
BLOCKS, SLACK = 8, 2
#: Fingerprints this many bits apart or fewer are always compared.
RADIUS = BLOCKS * (SLACK + 1) - 1
#: Windows also start up to this many words before and after a shared run's place, as edits may shift the rest.
SHIFT = 2
#: Shingles of this many characters or more weigh double.
LONG = 25
#: Item shingles up to which their table is sent to all executors (about 24 bytes each).
BROADCAST_SHINGLES = 1_000_000

_NEAR = [sum(1 << b for b in bits) for n in range(SLACK + 1) for bits in combinations(range(64 // BLOCKS), n)]


def _words(text: str) -> Column:
    """Lower-cased runs of letters and digits."""
    return F.array_remove(F.split(F.lower(F.col(text).cast("string")), r"[^\p{L}\p{M}\p{N}]+"), "")


def _once(column: str, expression: str) -> Column:
    """An expression of ``x``, which stands for the column's value. Spark may put a column's own expression in its
    place, and inside a lambda it would run for every element; a bound variable is evaluated once."""
    return F.expr(f"element_at(transform(array({column}), x -> {expression}), 1)")


def _hashes(words: str, stride: int = 1) -> Column:
    """A hash for every ``stride``-th run of five words, in order; none for fewer words."""
    return _once(words, f"CASE WHEN size(x) >= {WIDTH} THEN transform(sequence(1, size(x) - {WIDTH - 1}, {stride}), "
                        f"i -> xxhash64(slice(x, i, {WIDTH}))) END")


def _shingles(words: str) -> Column:
    """Distinct shingles with their weights."""
    return _once(words, f"array_distinct(transform(sequence(1, size(x) - {WIDTH - 1}), i -> named_struct("
                        f"'h', xxhash64(slice(x, i, {WIDTH})), 'w', "
                        f"IF(length(array_join(slice(x, i, {WIDTH}), '')) >= {LONG}, 2, 1))))")


def _fingerprint(shingles: str) -> Column:
    """SimHash: bit b is set if the shingles whose hash has it weigh more than the others."""
    bits = _once(shingles, """aggregate(sequence(0, 63), 0L, (bits, b) -> bits | shiftleft(IF(aggregate(x, 0L,
        (sum, s) -> sum + IF((shiftright(s.h, b) & 1L) = 1L, s.w, -s.w)) > 0, 1L, 0L), b))""")
    return F.coalesce(bits, F.lit(0).cast("long"))


def _blocks(fingerprint: str) -> Column:
    """The fingerprint's blocks, written out one by one so that no filter repeats their computation below."""
    bits = 64 // BLOCKS
    return F.array(*[F.shiftright(fingerprint, k * bits).bitwiseAND((1 << bits) - 1) for k in range(BLOCKS)])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, percent: int = 80, id_column: str = "doc_id",
                            text_column: str = "text", item_column: str = "item_id", item_text: str = "text") -> DataFrame:
    """Benchmark items that documents hold, whole or with small edits.

    Letter case and punctuation don't matter. Returns one row per document and item whose
    weighted similarity reaches ``percent`` per cent: the two ids, the best window's
    ``start`` (counted in words) and ``n_words``, and its ``similarity``; of equally similar
    windows, the first. Items of fewer than five words are too short to tell a leak from ordinary
    language and never match. Null or empty texts match nothing. Rows without an id are
    reported with a null id; repeated rows count once. Other columns are ignored.
    """
    items = (benchmark.select(F.col(item_column).alias("item"), _words(item_text).alias("w")).where(F.size("w") >= WIDTH)
             .distinct().withColumn("length", F.size("w")))
    least, total = items.agg(F.min("length"), F.sum("length")).first()
    stride = max(1, min(8, ((least or WIDTH) - WIDTH + 1) // 3)) if percent >= 80 else 1
    places = (items.select("length", F.posexplode(_hashes("w")).alias("place", "h")).distinct())
    if (total or 0) <= BROADCAST_SHINGLES:
        places = F.broadcast(places)
    hits = (documents.select(F.col(id_column).alias("doc"), _words(text_column).alias("w"))
            .select("doc", "w", F.posexplode(_hashes("w", stride)).alias("at", "h")).join(places, "h"))
    hits = (hits.select("doc", "length", "w", (F.col("at") * stride - F.col("place")).alias("place"))
            .select("doc", "length", "w", "place", F.explode(F.array(*map(F.lit, range(-SHIFT, SHIFT + 1)))).alias("shift"))
            .select("doc", "length", "w", (F.col("place") + F.col("shift")).alias("start")))
    begin = F.greatest(F.lit(0), F.least("start", F.size("w") - F.col("length")))
    windows = (hits.select("doc", "length", begin.alias("start"), "w")
               .select("doc", "length", "start", F.slice("w", F.col("start") + 1, F.col("length")).alias("w")).distinct()
               .withColumn("s", _shingles("w")).withColumn("f", _fingerprint("s")))
    marked = (items.withColumn("s", _shingles("w")).withColumn("f", _fingerprint("s")).select("item", "length", "s", "f"))
    near = F.array(*[F.lit(m).cast("long") for m in _NEAR])
    index = (marked.select(F.col("f").alias("item_f"), "length", F.posexplode(_blocks("f")).alias("k", "v"))
             .select("item_f", "length", "k", F.explode(F.transform(near, lambda m: m.bitwiseXOR(F.col("v")))).alias("v")).distinct())
    close = (windows.select("doc", "start", "length", "s", "f", F.posexplode(_blocks("f")).alias("k", "v"))
             .join(index, ["length", "k", "v"])
             .where(F.bit_count(F.col("f").bitwiseXOR(F.col("item_f"))) <= RADIUS)
             .select("doc", "start", "length", "s", "item_f").distinct())
    weight = lambda column: F.aggregate(column, F.lit(0).cast("long"), lambda sum, s: sum + s["w"])
    both = weight(F.array_intersect("s", "item_s"))
    return (close.join(marked.select("item", "length", F.col("s").alias("item_s"), F.col("f").alias("item_f")), ["length", "item_f"])
            .select("doc", "item", "start", F.col("length").alias("n_words"), both.alias("both"),
                    (weight(F.col("s")) + weight(F.col("item_s")) - both).alias("all"))
            .where(F.col("both") * 100 >= F.col("all") * percent)
            .groupBy("doc", "item").agg(F.max(F.struct((F.col("both") / F.col("all")).alias("similarity"),
                                                       (-F.col("start")).alias("back"), "n_words")).alias("best"))
            .select(F.col("doc").alias(id_column), F.col("item").alias(item_column), (-F.col("best.back")).alias("start"),
                    "best.n_words", "best.similarity"))
