"""Language identification of whole texts from labels of their bytes.

A bidirectional gated recurrent network (``byte_tagger``) reads each word and gives every
byte position a probability per language; a document's probabilities are the mean over
all its positions. Words recur, so each worker process labels a word once and keeps the
result.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.llm.batches import Places, by_bytes
from ledgerloom.llm.byte_tagger import ByteTagger
from ledgerloom.llm.word_encoder import strings

#: Longest run of bytes that the network reads at once; longer words are read in parts.
LONGEST = 24
#: Words whose probabilities a worker process keeps; beyond it, the memory starts anew.
KEPT_WORDS = 300_000
UNKNOWN = "und"

_HAS_LETTER = re.compile(rb"[A-Za-z\x80-\xff]")
_LETTER = re.compile(r"[^\W\d_]")


def _parts(word: bytes) -> list[bytes]:
    """What the network reads of a word: nothing of one without letters."""
    return [word[i : i + LONGEST] for i in range(0, len(word), LONGEST)] if _HAS_LETTER.search(word) else []


class LanguageModel:
    """A trained network, the languages it knows, and the words it has labelled so far."""

    def __init__(self, tagger: ByteTagger, languages: list[str]) -> None:
        self.tagger, self.languages = tagger, languages
        self._forget()

    def __getstate__(self) -> tuple:
        return self.tagger, self.languages

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    def _forget(self) -> None:
        self._place = Places()
        self._sums = np.zeros((0, len(self.languages) + 1), np.float32)

    def _learn(self, words: list[bytes]) -> None:
        """Add each new word's sum of label probabilities and its number of labelled positions."""
        parts, owner = [], []
        for i, word in enumerate(words):
            for part in _parts(word):
                parts.append(part)
                owner.append(i)
        sums = np.zeros((len(words), len(self.languages) + 1), np.float32)
        lengths, owners = np.array([len(p) for p in parts], dtype=np.int64), np.array(owner, dtype=np.int64)
        for length in np.unique(lengths):
            same = np.flatnonzero(lengths == length)
            for a in range(0, len(same), 4096):
                at = same[a : a + 4096]
                data = np.frombuffer(b"".join(parts[k] for k in at), np.uint8).reshape(len(at), -1)
                found, _ = self.tagger.label(data)
                np.add.at(sums, owners[at], np.concatenate(
                    (found.sum(axis=0), np.full((len(at), 1), length, np.float32)), axis=1))
        self._sums = np.concatenate((self._sums, sums))

    def identify(self, texts: list[str]) -> tuple[list[str], list[float]]:
        """The most probable language of every text, and its probability."""
        if not self.languages:
            return [UNKNOWN] * len(texts), [0.0] * len(texts)
        if len(self._place) > KEPT_WORDS:
            self._forget()
        order: list[int] = []
        edges = [0]
        for text in texts:
            order += map(self._place.__getitem__, text.encode().split())
            edges.append(len(order))
        if self._place.new:
            self._learn(self._place.new)
            self._place.new = []
        totals = np.zeros((len(order) + 1, len(self.languages) + 1))
        np.cumsum(self._sums[order], axis=0, dtype=np.float64, out=totals[1:])
        pooled = np.diff(totals[edges], axis=0)
        shares = pooled[:, :-1] / np.maximum(pooled[:, -1:], 1)
        best = shares.argmax(axis=1)
        languages, scores = [], []
        for text, i, share in zip(texts, best.tolist(), shares, strict=True):
            known = any(m[0].isalpha() for m in _LETTER.finditer(text))
            languages.append(self.languages[i] if known else UNKNOWN)
            scores.append(min(1.0, float(share[i])) if known else 0.0)
        return languages, scores


def train_language_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang",
                         sample_documents: int = 500, words_per_document: int = 20, seed: int = 0) -> LanguageModel:
    """Train on a bounded sample: up to ``sample_documents`` labelled texts of each language, and
    ``words_per_document`` words of each, both drawn by hash over all rows and whole texts.

    Rows without a language or text are left out. Without any labelled row, the model knows
    no language and every text is ``und``.
    """
    def words(batches):
        for batch in by_bytes(batches, "text"):
            rows = []
            for language, text in zip(batch.column("language").to_pylist(), strings(batch.column("text")), strict=True):
                parts = [p for w in text.encode().split() for p in _parts(w)]
                rng = np.random.default_rng((seed, len(text)))
                rows += [(language, parts[i]) for i in rng.integers(0, len(parts), words_per_document if parts else 0)]
            yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.string()),
                                              pa.array([r[1] for r in rows], pa.binary())], ["language", "word"])

    labelled = documents.select(F.col(language_column).cast("string").alias("language"),
                                F.col(text_column).cast("string").alias("text")).where("language is not null and text is not null")
    sizes = {r["language"]: r["count"] for r in labelled.groupBy("language").count().collect()}
    keep = F.lit(False)
    for language, n in sizes.items():
        share = min(1.0, sample_documents / n)
        keep = keep | ((F.col("language") == language) & (F.pmod(F.xxhash64("text", F.lit(seed)), F.lit(1 << 30)) < int(share * (1 << 30))))
    sample = labelled.where(keep).mapInArrow(words, "language string, word binary").toArrow()
    languages = sorted(sizes)
    # In a fixed order, so that the same documents give the same model however they are stored.
    pairs = sorted(zip(sample.column("language").to_pylist(), sample.column("word").to_pylist(), strict=True))
    truth, found = np.array([languages.index(x) for x, _ in pairs], dtype=np.int64), [w for _, w in pairs]
    tagger = ByteTagger(len(languages), seed=seed)
    if len(truth):
        # As many words of each language, so that no language is likely before a byte is read.
        rng = np.random.default_rng(seed)
        each = int(np.median(np.bincount(truth)[np.bincount(truth) > 0]))
        at = np.concatenate([rng.choice(np.flatnonzero(truth == k), each) for k in np.unique(truth)])
        tagger.train([found[i] for i in at], truth[at], seed=seed)
    return LanguageModel(tagger, languages)


def identify_languages(documents: DataFrame, model: LanguageModel, text_column: str = "text",
                       language: str = "lang_pred", score: str = "score") -> DataFrame:
    """Add each row's language and its probability (0 to 1), judged from the whole text alone.

    Null texts and texts without a letter get the language ``und`` and score 0. Input columns
    that have the new columns' names are replaced; all others stay as they are.
    """
    kept = documents.drop(language, score)
    if text_column in (language, score):
        raise ValueError("the text column can't be replaced by a result")
    schema = T.StructType([*kept.schema.fields, T.StructField(language, T.StringType()), T.StructField(score, T.DoubleType())])
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def run(batches):
        for batch in by_bytes(batches, text_column):
            languages, scores = shared.value.identify(strings(batch.column(text_column)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(languages, pa.string()), pa.array(scores, pa.float64())],
                                             [*batch.schema.names, language, score])

    return kept.mapInArrow(run, schema)
