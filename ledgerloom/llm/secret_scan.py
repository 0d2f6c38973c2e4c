"""Find secrets in texts, with a random forest that removes false findings.

Long strings with digits are candidates, and so is every value that a name like ``password``
or a header introduces, whatever its length and characters. The forest judges each by its length, how its
characters follow one another, how much of it dictionary words cover, the text's path, and
the neighbouring words. It learns from labelled findings.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.batches import by_bytes
from ledgerloom.llm.word_encoder import strings

#: Words of the dictionary: the most frequent ones of four letters or more.
DICTIONARY = 2000
#: Labelled findings that the forest learns from at most, drawn by hash.
TRAINING = 50_000
CANDIDATE, DIGIT = re.compile(r"[A-Za-z0-9+/_=.@:-]{12,}"), re.compile("[0-9]")
#: What introduces a secret, in lower case: a name with ``=`` or ``:``, or an authorization scheme, and perhaps a quote.
INTRODUCTION = (r"(?:(?:token|secret(?:[_-]?key)?|passw(?:or)?d|passphrase|pwd|credentials?|authorization|(?:api|access|private|auth)[_-]?key"
                r"|(?<![a-z])key)(?:[_-]\w+)?[\"']?\s*(?:=>|:=|=|:)\s*[\"']?(?:(?:bearer|basic|token)\s+)?|\bbearer\s+)[\"']?")
#: Every introduction holds one of these, so that most texts need no search for it.
HINTS = ("token", "secret", "passw", "passphrase", "pwd", "credential", "authorization", "key", "bearer")
#: A value ends at its quote, or else at white space and the punctuation before it.
NAMED = re.compile(INTRODUCTION + r"""(?:(?<=")(?:[^"\\\n]|\\.)+(?=")|(?<=')(?:[^'\\\n]|\\.)+(?=')|[^\s"']\S*?(?=["',;)}\]]*(?:\s|$)))""", re.IGNORECASE)
_INTRODUCTION = re.compile(INTRODUCTION, re.IGNORECASE)
#: Characters on either side of a candidate in which its neighbouring words are looked for.
CONTEXT = 40
NUMBERS = ["length", "digits", "upper", "letter_to_digit", "digit_to_letter", "same_kind", "hex", "covered"]


def _spans(text: str) -> list[tuple[int, int]]:
    """Where a text's candidates start and end; a long string inside a named value's assignment is no candidate of its own."""
    lower = text.lower()
    named = list(NAMED.finditer(text)) if any(w in lower for w in HINTS) else []
    found = {(_INTRODUCTION.match(text, m.start()).end(), m.end()) for m in named}
    inside = iter(named)
    last = next(inside, None)
    for m in CANDIDATE.finditer(text):
        while last and last.end() < m.end():
            last = next(inside, None)
        if DIGIT.search(m[0]) and not (last and last.start() <= m.start()):
            found.add(m.span())
    return sorted(found)


def find_candidates(texts: DataFrame, id_column: str = "doc_id", text_column: str = "text", path_column: str = "source") -> DataFrame:
    """Every string of a text that may be a secret: the id, ``path``, ``start``, ``candidate``, and the words ``before`` and ``after``.

    ``start`` counts code points. Null texts have no candidates, and a null path is kept.
    """
    rows = texts.select(F.col(id_column).alias("doc"), F.col(path_column).cast("string").alias("path"), F.col(text_column).cast("string").alias("text"))

    def run(batches):
        for batch in by_bytes(batches, "text"):
            found = [(i, start, text[start:end], text[max(0, start - CONTEXT) : start].lower(), text[end : end + CONTEXT].lower())
                     for i, text in enumerate(strings(batch.column("text"))) for start, end in _spans(text)]
            at, *others = zip(*found, strict=True) if found else [()] * 5
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(c).take(pa.array(at, pa.int64())) for c in ("doc", "path")]
                                             + [pa.array(x, kind) for x, kind in zip(others, kinds, strict=True)],
                                             [id_column, "path", "start", "candidate", "before", "after"])

    fields = [T.StructField(id_column, rows.schema["doc"].dataType), T.StructField("path", T.StringType()), T.StructField("start", T.LongType())]
    return rows.mapInArrow(run, T.StructType(fields + [T.StructField(c, T.StringType()) for c in ("candidate", "before", "after")]))


def certain_label() -> Column:
    """1 for candidates that a name introduces and that are quoted or have digits, 0 for plain numbers and mail addresses, else null."""
    named = F.col("before").rlike(INTRODUCTION + "$")
    plain = F.col("candidate").rlike(r"^[\d.:/+-]+$|^[\w.+-]+@[\w-]+(\.[\w-]+)+$")
    return F.when(named & (F.col("before").rlike("[\"']$") | F.col("candidate").rlike(r"\d")), 1).when(~named & plain, 0)


def frequent_words(texts: DataFrame, text_column: str = "text") -> list[str]:
    """The dictionary, counted over all texts; never more than ``DICTIONARY`` words."""
    words = texts.select(F.explode(F.split(F.lower(F.col(text_column).cast("string")), r"[^\p{L}]+")).alias("word"))
    top = words.where(F.length("word").between(4, 12)).groupBy("word").count().orderBy(F.desc("count"), "word").limit(DICTIONARY)
    return [r.word for r in top.collect()]


def describe_candidates(candidates: DataFrame, dictionary: list[str]) -> DataFrame:
    """Add the features that the forest uses."""
    c = F.col("candidate")
    size = F.length(c)
    count = lambda pattern: F.regexp_count(c, F.lit(pattern)) / size
    known = "|".join(sorted(dictionary, key=lambda w: (-len(w), w))) or "$^"
    return (candidates.withColumn("length", size.cast("double")).withColumn("digits", count(r"\d")).withColumn("upper", count("[A-Z]"))
            .withColumn("letter_to_digit", count(r"[A-Za-z](?=\d)")).withColumn("digit_to_letter", count(r"\d(?=[A-Za-z])"))
            .withColumn("same_kind", count(r"[a-z](?=[a-z])|[A-Z](?=[A-Z])|\d(?=\d)")).withColumn("hex", count("[0-9A-Fa-f]"))
            .withColumn("covered", 1 - F.length(F.regexp_replace(F.lower(c), known, "")) / size)
            .withColumn("word_before", F.regexp_extract("before", r"(\p{L}+)\P{L}*$", 1)).withColumn("word_after", F.regexp_extract("after", r"(\p{L}+)", 1))
            .withColumn("folder", F.coalesce(F.regexp_extract("path", r"^([^\d]*)", 1), F.lit(""))))


def train_secret_forest(findings: DataFrame, dictionary: list[str], seed: int = 0) -> PipelineModel | None:
    """Fit the forest on candidates with a ``label`` of 1 for secrets and 0 for others; None unless both occur."""
    if findings.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    sample = describe_candidates(findings.where("label is not null"), dictionary).orderBy(F.xxhash64("candidate", "before", "after"), "candidate").limit(TRAINING)
    words = FeatureHasher(inputCols=["word_before", "word_after", "folder"], outputCol="words", numFeatures=256)
    both = VectorAssembler(inputCols=[*NUMBERS, "words"], outputCol="features")
    forest = RandomForestClassifier(numTrees=40, maxDepth=8, seed=seed, featureSubsetStrategy="0.3")
    return Pipeline(stages=[words, both, forest]).fit(sample.withColumn("label", F.col("label").cast("double")))


def scan_secrets(candidates: DataFrame, forest: PipelineModel | None, dictionary: list[str], threshold: float = 0.5) -> DataFrame:
    """Candidates that the forest takes for secrets, with their ``probability``; without a forest nothing is removed, and it is null."""
    if forest is None:
        return candidates.withColumn("probability", F.lit(None).cast("double"))
    judged = forest.transform(describe_candidates(candidates, dictionary))
    return (judged.withColumn("probability", vector_to_array("probability")[1]).where(F.col("probability") >= threshold)
            .select(*candidates.columns, "probability"))
