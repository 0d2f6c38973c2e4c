"""Ordered scans that stay distributed when one group is huge.

A file's lines must be scanned in order (is this line inside a quoted field?
which record does it belong to? what is the record's number?). Partitioning a
window by file would put the largest file in one task, so each file is cut
into fixed-size chunks of line numbers:

1. windows partitioned by (file, chunk) scan it once for each state it may begin in,
2. each chunk is summarised to one row (a tiny table, 1/CHUNK of the lines),
3. a window over those summaries gives each chunk its exclusive prefix,
4. the chunk prefix is joined back on (file, chunk) and picks one of the two scans.

Every task therefore holds at most CHUNK lines, whatever the file size.

The quote state is a scan over functions on {outside, inside}. A line maps the
state before it to the state after it by one of four functions, encoded as

    0 identity, 1 swap, 2 always outside, 3 always inside

and composition of these codes is associative, so prefixes can be combined
chunk by chunk.

:func:`global_offsets` gives a total order's exclusive running sum without a
single-partition window: range partitioning spreads the rows, one pass per
partition sums locally, and the per-partition totals (one row per partition,
a size bounded by the partition count) are broadcast back as offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK = 4096

IDENTITY, SWAP, TO_OUT, TO_IN = 0, 1, 2, 3


def code_of(from_outside: Column, from_inside: Column) -> Column:
    """Code of the function that leads to inside from outside, and from inside, where the arguments are true."""
    codes = F.array(*map(F.lit, (TO_OUT, SWAP, IDENTITY, TO_IN)))
    return codes[from_outside.cast("int") + F.lit(2) * from_inside.cast("int")]


def apply_code(code: Column, inside: Column) -> Column:
    """State after applying ``code`` to ``inside``."""
    return (
        F.when(code == IDENTITY, inside)
        .when(code == SWAP, ~inside)
        .when(code == TO_OUT, F.lit(False))
        .otherwise(F.lit(True))
    )


def _exclusive_code_prefix(df: DataFrame, part: list[str], order: str, code: str, out: str) -> DataFrame:
    """Add ``out``: composition of ``code`` over earlier rows of the partition."""
    w_incl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    w_excl = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    is_const = F.col(code) >= TO_OUT
    staged = df.withColumn(
        "_swaps_incl", F.sum(F.when(F.col(code) == SWAP, 1).otherwise(0)).over(w_incl)
    )
    staged = staged.withColumn(
        "_last_const", F.last(F.when(is_const, F.col(code)), ignorenulls=True).over(w_excl)
    ).withColumn(
        "_swaps_at_const", F.last(F.when(is_const, F.col("_swaps_incl")), ignorenulls=True).over(w_excl)
    ).withColumn(
        "_swaps_before", F.col("_swaps_incl") - F.when(F.col(code) == SWAP, 1).otherwise(0)
    )
    odd_since_const = ((F.col("_swaps_before") - F.col("_swaps_at_const")) % 2) == 1
    odd_total = (F.col("_swaps_before") % 2) == 1
    const_val = F.when(F.col("_last_const") == TO_IN, F.lit(True)).otherwise(F.lit(False))
    prefix = F.when(
        F.col("_last_const").isNotNull(),
        F.when(const_val != odd_since_const, F.lit(TO_IN)).otherwise(F.lit(TO_OUT)),
    ).otherwise(F.when(odd_total, F.lit(SWAP)).otherwise(F.lit(IDENTITY)))
    return staged.withColumn(out, prefix).drop("_swaps_incl", "_last_const", "_swaps_at_const", "_swaps_before")


def scan_chunks(lines: DataFrame, group: str, order: str, code: str, counted: str) -> DataFrame:
    """Scan every chunk on its own, once for each quote state that it may begin in.

    Adds for both states, outside (``_out``) and inside (``_in``): ``before``, is the row inside a quoted
    field at its start; ``start``, the order value of the latest row up to here that isn't; and ``count``,
    how many such rows with ``counted`` there are up to here. ``lines`` must carry a ``chunk`` column.
    """
    scanned = _exclusive_code_prefix(lines, [group, "chunk"], order, code, "_prefix")
    states = {"out": False, "in": True}
    scanned = scanned.select("*", *[apply_code(F.col("_prefix"), F.lit(inside)).alias(f"before_{s}") for s, inside in states.items()])
    w = Window.partitionBy(group, "chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return scanned.drop("_prefix").select(
        "*", *[F.max(F.when(~F.col(f"before_{s}"), F.col(order))).over(w).alias(f"start_{s}") for s in states],
        *[F.sum(F.when(~F.col(f"before_{s}") & F.col(counted), 1).otherwise(0)).over(w).alias(f"count_{s}") for s in states])


def chunk_entries(scanned: DataFrame, group: str, order: str, code: str) -> DataFrame:
    """What holds where each chunk begins, from the chunks of its group before it: ``group, chunk`` and

    ``enters_in``, inside a quoted field; ``start_before`` and ``count_before``, the latest start and the count so far.
    """
    after_out, after_in = (apply_code(F.col(code), F.col(f"before_{s}")) for s in ("out", "in"))
    chunks = scanned.groupBy(group, "chunk").agg(
        F.max_by(code_of(after_out, after_in), F.col(order)).alias("_chunk_code"),
        *[F.max(c).alias(c) for c in ("start_out", "start_in", "count_out", "count_in")])
    chunks = _exclusive_code_prefix(chunks, [group], "chunk", "_chunk_code", "_prefix")
    chunks = chunks.withColumn("enters_in", apply_code(F.col("_prefix"), F.lit(False)))
    w = Window.partitionBy(group).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    return chunks.select(
        group, "chunk", "enters_in", F.max(entered("start")).over(w).alias("start_before"),
        F.coalesce(F.sum(entered("count")).over(w), F.lit(0)).alias("count_before"))


def entered(name: str) -> Column:
    """The scan's column ``name`` for the state in which the chunk really begins."""
    return F.when(F.col("enters_in"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))


def global_offsets(df: DataFrame, order: list[Column], weight: str, out: str, partitions: int | None = None) -> DataFrame:
    """Add ``out`` = sum of ``weight`` over all rows strictly before each row in ``order``.

    ``order`` must be a total order (ties broken by a unique key). The frame is
    range-partitioned on ``order`` and checkpointed, so the per-partition sums
    and the rows they offset come from one materialisation even if an executor
    is lost.
    """
    from ledgerloom.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_go_pid", F.spark_partition_id())
    w = Window.partitionBy("_go_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_go_local", F.coalesce(F.sum(weight).over(w), F.lit(0))).checkpoint(eager=True)
    totals = local.groupBy("_go_pid").agg(F.sum(weight).alias("_go_tot"))
    wt = Window.orderBy("_go_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_go_pid", F.coalesce(F.sum("_go_tot").over(wt), F.lit(0)).alias("_go_base"))
    return (
        local.join(F.broadcast(offsets), "_go_pid")
        .withColumn(out, (F.col("_go_base") + F.col("_go_local")).cast("long"))
        .drop("_go_pid", "_go_local", "_go_base")
    )
