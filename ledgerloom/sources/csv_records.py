"""CSV exports stored as one table row per physical line.

An export arrives as ``(export_id, line_no, raw_line)`` rows. These functions
profile each export's header (delimiter, header cells) and rebuild its CSV
records, honouring quotes, doubled quotes and quoted line breaks, without ever
collecting an export into one task: the quote state and record numbering are
chunked ordered scans (:mod:`ledgerloom.operators.prefix`).

CSV rules implemented here:

* a field is split at the delimiter outside double quotes;
* spaces at the start of a field are dropped;
* a field that starts with a quote ends at the next single quote; doubled
  quotes inside give one quote; delimiters and line feeds inside are text;
  any text after the closing quote (up to the delimiter) is appended;
* a quote met inside an unquoted field is ordinary text;
* a record ends at a line feed outside quotes; empty lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.prefix import CHUNK, IDENTITY, TO_OUT, apply_code, chunk_entries, code_of, entered, scan_chunks
from ledgerloom.session import stored

# Candidate delimiters in tie-break order, with their Java-regex escapes.
DELIMITERS = [(",", ","), (";", ";"), ("\t", "\\t"), ("|", "\\|")]

_QUOTED = r'"(?:[^"]|"")*+"'
_OPEN_TAIL = r'"(?:[^"]|"")*+$'


def _field(d: str) -> str:
    """One field starting right after a delimiter (or line start), unanchored."""
    return rf' *+(?:{_QUOTED}[^{d}]*+|(?:[^ "{d}][^{d}]*+)?)'


def _patterns(d: str) -> dict[str, str]:
    f = _field(d)
    return {
        # from outside quotes, the line ends inside an open quoted field
        "open_from_out": rf"^(?:{f}{d})*+ *+{_OPEN_TAIL}",
        # from inside a quoted field, the line never closes it
        "still_in": r'^(?:[^"]|"")*+$',
        # from inside, the field closes and a later field opens and stays open
        "reopen": rf'^(?:[^"]|"")*+"[^{d}]*+(?:{d}{f})*?{d} *+{_OPEN_TAIL}',
        # one record's fields, matched on the record with a delimiter put in
        # front: every match is a delimiter and the field after it, so no
        # match is empty
        "field": rf'{d}( *+(?:{_QUOTED}[^{d}]*+|[^{d}]*+))',
    }


def _by_delimiter(delim: Column, build) -> Column:
    expr = None
    for char, esc in DELIMITERS:
        branch = build(esc)
        expr = F.when(delim == char, branch) if expr is None else expr.when(delim == char, branch)
    return expr


def transition_code(line: Column, delim: Column) -> Column:
    """How the line maps the quote state before it to the state after it."""
    def build(esc: str) -> Column:
        p = _patterns(esc)
        out_to_in = line.rlike(p["open_from_out"])
        in_to_in = line.rlike(p["still_in"]) | line.rlike(p["reopen"])
        return code_of(out_to_in, in_to_in)
    return F.when(F.instr(line, '"') == 0, F.lit(IDENTITY)).otherwise(_by_delimiter(delim, build))


def split_fields(record: Column, delim: Column) -> Column:
    """Array of field values of one CSV record text."""
    pattern = _by_delimiter(delim, lambda esc: F.lit(_patterns(esc)["field"]))
    plain = F.split(record, F.concat(F.lit("\\"), delim), -1)
    spaced = F.startswith(record, F.lit(" ")) | F.contains(record, F.concat(delim, F.lit(" ")))

    def unquote(f: Column) -> Column:
        g = F.ltrim(f)
        quoted = r'(?s)^"((?:[^"]|"")*+)"(.*)$'
        return F.when(
            F.startswith(g, F.lit('"')) & g.rlike(quoted),
            F.concat(F.replace(F.regexp_extract(g, quoted, 1), F.lit('""'), F.lit('"')), F.regexp_extract(g, quoted, 2)),
        ).otherwise(g)

    return F.when(F.instr(record, '"') > 0, F.transform(F.regexp_extract_all(F.concat(delim, record), pattern, 1), unquote)).when(
        spaced, F.transform(plain, lambda f: F.ltrim(f))).otherwise(plain)


def export_headers(lines: DataFrame) -> DataFrame:
    """Per export: the line number and text of its first line, BOM removed.

    The numbers are found first and stored, so that only they are aggregated and Spark knows how few they are.
    Lines beyond the largest of them can't be headers, so almost no line takes part in the join.
    """
    first = stored(lines.groupBy("export_id").agg(F.min("line_no").alias("line_no")), "first-lines")
    last = F.lit(first.agg(F.max("line_no")).first()[0])
    return lines.where(F.col("line_no") <= last).join(first, ["export_id", "line_no"]).dropDuplicates(["export_id"]).select(
        "export_id", F.col("line_no").alias("header_line_no"),
        F.regexp_replace("raw_line", "^﻿", "").alias("header"),
    )


def delimiter_of(header: Column) -> Column:
    """Most frequent candidate outside quoted spans; ties to the earlier; none gives comma."""
    outside = F.regexp_replace(header, '"[^"]*"', "")
    counts = [F.length(outside) - F.length(F.replace(outside, F.lit(c), F.lit(""))) for c, _ in DELIMITERS]
    chars = [c for c, _ in DELIMITERS]
    expr = None
    for i, c in enumerate(chars):
        wins = F.lit(True)
        for j in range(len(chars)):
            if j < i:
                wins = wins & (counts[i] > counts[j])
            elif j > i:
                wins = wins & (counts[i] >= counts[j])
        expr = F.when(wins, F.lit(c)) if expr is None else expr.when(wins, F.lit(c))
    return expr.otherwise(F.lit(","))


#: Lines within which a header record must end; else its open quote is an error, and it ends with its first line.
HEADER_LINES = 100


def _header_record(d: str) -> str:
    """Matches the first record of a text."""
    field = rf' *+(?:"[^"]*+(?:""[^"]*+)*+"[^{d}\n]*+|[^"{d}\n ][^{d}\n]*+)?+'
    return rf"^{field}(?:{d}{field})*+(?=\n|\z)"


def spanning_headers(lines: DataFrame) -> DataFrame:
    """Like :func:`detect_delimiters` for headers whose quoted cells may span lines.

    The header is read once with each delimiter, and the one that separates most cells counts.
    ``header_line_no`` is that of the header's last line.
    """
    place = F.row_number().over(Window.partitionBy("export_id").orderBy("line_no"))
    heads = lines.withColumn("_n", place).where(F.col("_n") <= HEADER_LINES).groupBy("export_id").agg(
        F.array_sort(F.collect_list(F.struct("line_no", "raw_line"))).alias("_head"))
    heads = heads.withColumn("_text", F.regexp_replace(
        F.array_join(F.transform("_head", lambda x: x["raw_line"]), "\n"), "^\ufeff", ""))

    def read_with(i: int, char: str, esc: str) -> Column:
        record = F.regexp_extract("_text", _header_record(esc), 0)
        record = F.when(record == "", F.substring_index("_text", "\n", 1)).otherwise(record)
        outside = F.regexp_replace(record, '"[^"]*"', "")
        found = F.length(outside) - F.length(F.replace(outside, F.lit(char), F.lit("")))
        return F.struct(found.alias("found"), F.lit(-i).alias("first"), F.lit(char).alias("delimiter"), record.alias("header"))

    best = F.array_max(F.array(*[read_with(i, *d) for i, d in enumerate(DELIMITERS)]))
    heads = heads.withColumn("_best", best).select("export_id", "_head", "_best.header", "_best.delimiter")
    last = F.size(F.split("header", "\n", -1))
    return heads.select("export_id", F.element_at("_head", last)["line_no"].alias("header_line_no"), "header", "delimiter")


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """``export_id, header, delimiter`` per export."""
    heads = export_headers(lines)
    return heads.select("export_id", "header_line_no", "header", delimiter_of(F.col("header")).alias("delimiter"))


def chunked_lines(lines: DataFrame) -> DataFrame:
    """``export_id, line_no, raw_line`` and ``chunk``, which cuts an export into runs of ``CHUNK`` line numbers."""
    return lines.select("export_id", "line_no", "raw_line", F.floor(F.col("line_no") / F.lit(CHUNK)).cast("long").alias("chunk"))


def parse_records(lines: DataFrame, export_info: DataFrame) -> DataFrame:
    """Rebuild CSV records of every export.

    ``lines`` are chunked lines (:func:`chunked_lines`); rows equal in export_id and line_no are copies
    of one line. ``export_info`` holds one row per export with at least ``header_line_no``
    and ``delimiter`` (other columns are carried onto every record).
    Returns one row per data record: ``export_id, record_no, fields`` plus the
    export columns. Lines are shuffled and scanned once, by (export, chunk), and the scan is stored;
    export-level columns travel with a (export, chunk) table, so that no task gets all lines of one export.
    That table is joined where the lines lie dealt out by its keys, so they stay there however large it is.
    """
    chunk = ["export_id", "chunk"]
    places = stored(lines.select(*chunk).distinct().join(stored(export_info, "exports"), "export_id", "left"), "places")
    once = lines.repartition(*chunk).dropDuplicates([*chunk, "line_no"])
    headed = once.join(places.select(*chunk, "header_line_no", "delimiter").dropDuplicates(chunk), chunk, "left")
    in_header = F.col("line_no") == F.col("header_line_no")
    coded = headed.select(
        "export_id", "chunk", "line_no", "raw_line",
        # The header ends with its line, even if a quote in it stays open.
        F.when(in_header, F.lit(TO_OUT)).otherwise(transition_code(F.col("raw_line"), F.col("delimiter"))).alias("_code"),
        (~in_header & (F.col("raw_line") != "")).alias("_filled"))
    scanned = stored(scan_chunks(coded, "export_id", "line_no", "_code", "_filled").join(places, chunk), "scanned-lines")
    # An export's first chunk begins outside quotes with nothing before it. Few exports have more chunks.
    entries = chunk_entries(scanned, "export_id", "line_no", "_code").where("enters_in or start_before is not null or count_before > 0")
    extra = [c for c in export_info.columns if c != "export_id"]
    numbered = scanned.join(stored(entries, "chunks"), chunk, "left").withColumns({
        "enters_in": F.coalesce("enters_in", F.lit(False)), "count_before": F.coalesce("count_before", F.lit(0))})
    numbered = numbered.withColumn("_in_before", entered("before"))
    data = numbered.select(
        "export_id", "line_no", "raw_line", *extra, (~F.col("_in_before")).alias("_start"),
        apply_code(F.col("_code"), F.col("_in_before")).alias("_in_after"),
        (~F.col("_in_before") & F.col("_filled")).alias("_counted"),
        F.coalesce(entered("start"), F.col("start_before")).alias("_record_line"),
        (entered("count") + F.col("count_before")).cast("long").alias("_record_no"),
    ).where(F.col("_record_line") != F.col("header_line_no"))

    single = data.where(F.col("_start") & ~F.col("_in_after") & F.col("_counted")).select(
        "export_id", F.col("_record_no").alias("record_no"), F.col("raw_line").alias("_text"), *extra
    )
    spanning = (
        data.where(~(F.col("_start") & ~F.col("_in_after")))
        .groupBy("export_id", "_record_line")
        .agg(
            F.max(F.when(F.col("_start"), F.col("_record_no"))).alias("record_no"),
            F.array_sort(F.collect_list(F.struct("line_no", "raw_line"))).alias("_parts"),
            *[F.first(c).alias(c) for c in extra],
        )
        .select(
            "export_id", "record_no",
            F.array_join(F.transform("_parts", lambda p: p["raw_line"]), "\n").alias("_text"),
            *extra,
        )
    )
    records = single.unionByName(spanning)
    return records.withColumn("fields", split_fields(F.col("_text"), F.col("delimiter"))).drop("_text")


def header_cells(headers: DataFrame) -> DataFrame:
    """``export_id, pos, cell`` for every header cell (pos from 0)."""
    return headers.select(
        "export_id", F.posexplode(split_fields(F.col("header"), F.col("delimiter"))).alias("pos", "cell")
    )
