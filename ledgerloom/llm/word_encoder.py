"""Token ids of whole texts, encoding every distinct word of a worker's texts once."""

from __future__ import annotations

import json
import re
from itertools import chain

import numpy as np
import pyarrow.compute as pc
import pyarrow.fs as pafs

from ledgerloom.llm.batches import Places

#: Words whose ids a worker process keeps; beyond it, those that didn't recur go.
KEPT_WORDS = 800_000

_SPACE_RUN, _LONE_SPACE = re.compile(r" \s"), re.compile(r"(?<=\S) (?=\S)")
_WORD = re.compile(r"([^\W\d_]+)([^\w\s]*)\Z")


def _visible_bytes() -> np.ndarray:
    """Byte-level vocabularies write printable Latin-1 bytes as themselves, and the others as U+0100 and up."""
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = (b for b in range(256) if b not in printable)
    table = np.arange(256, dtype="<u2")
    for i, b in enumerate(others):
        table[b] = 256 + i
    return table


class WordEncoder:
    """Encode texts with a tokenizer file of the tokenizers library.

    Byte-level tokenizers split before a space that follows or precedes other characters,
    so the ids of a text are those of its space-separated words in a row. Words that
    occurred before come from memory, which makes repetitive text several times faster.
    Tokenizers of another kind encode whole texts.

    Put one into a Spark broadcast variable: each worker process then unpacks it once,
    and its memory lasts from task to task.
    """

    def __init__(self, definition: str) -> None:
        self.definition = definition
        self._start()

    @classmethod
    def from_file(cls, path: str) -> WordEncoder:
        """Read the tokenizer file on the driver; executors need no copy of it."""
        system, inner = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        with system.open_input_stream(inner) as f:
            return cls(f.read().decode("utf-8"))

    def __getstate__(self) -> str:
        return self.definition

    def __setstate__(self, definition: str) -> None:
        self.__init__(definition)

    def _start(self) -> None:
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(self.definition)
        parts = json.loads(self.definition)
        splitter = parts.get("pre_tokenizer") or {}
        added = [t["content"] for t in parts.get("added_tokens", [])]
        self._by_word = (
            parts.get("normalizer") is None
            and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
            and not splitter.get("add_prefix_space")
            and parts["model"]["type"] == "BPE"
            and not any(" " in t or _WORD.match(t) for t in added)
        )
        self._visible = _visible_bytes()
        self._place = Places()
        self._ids = np.empty(0, dtype=np.uint32)
        self._ends = np.zeros(1, dtype=np.int64)
        self._uses = np.empty(0, dtype=np.int64)

    def _forget(self) -> None:
        """Drop the words that occurred once since they were learned; drop all if that leaves too many."""
        again = np.flatnonzero(self._uses[: len(self._place)] > 1)
        if len(again) > KEPT_WORDS // 2:
            again = again[:0]
        words, lengths = list(self._place), self._ends[again + 1] - self._ends[again]
        self._place = Places()
        for i in again.tolist():
            self._place[words[i]] = len(self._place)
        self._ids = self._ids[_ranges(self._ends[again], lengths)]
        self._ends = np.concatenate(([0], np.cumsum(lengths)))
        self._uses = np.zeros(len(again), dtype=np.int64)

    def _show(self, text: str) -> str:
        """The text as the vocabulary writes its bytes."""
        return self._visible[np.frombuffer(text.encode(), dtype=np.uint8)].tobytes().decode("utf-16-le")

    def _learn(self, words: list[str]) -> None:
        """Add the ids of new words. Letters and the punctuation after them are separate tokens, so endings are encoded once."""
        matches = [m if (m := _WORD.match(w)) and m[1].isalpha() else None for w in words]
        letters = "\n".join([" " + m[1] for m in matches if m])
        shown = self._show(letters).split(chr(self._visible[10]))
        tokenize, endings = self._tokenizer.model.tokenize, {"": []}
        for ending in {m[2] for m in matches if m and m[2]}:
            endings[ending] = [t.id for t in tokenize(self._show(ending))]
        found = iter([[t.id for t in tokenize(x)] for x in shown] if letters else ())
        whole = [w[1:] if w[:1] == " " else " " + w for w, m in zip(words, matches, strict=True) if not m]
        rest = iter(self._tokenizer.encode_batch(whole, add_special_tokens=False) if whole else ())
        lists = [next(found) + endings[m[2]] if m else next(rest).ids for m in matches]
        lengths = np.fromiter(map(len, lists), dtype=np.int64, count=len(lists))
        known, total = len(self._place) - len(words), len(self._place)
        used, new = int(self._ends[known]), int(lengths.sum())
        self._ids, self._ends, self._uses = _grown(self._ids, used + new), _grown(self._ends, total + 1), _grown(self._uses, total)
        self._ids[used : used + new] = np.fromiter(chain.from_iterable(lists), dtype=np.uint32, count=new)
        self._ends[known + 1 : total + 1] = used + np.cumsum(lengths)

    def encode(self, texts: list[str], end: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and each text's number of ids; ``end`` is appended to every text."""
        if not self._by_word:
            lists = [e.ids for e in self._tokenizer.encode_batch(texts, add_special_tokens=False)]
            tail = [] if end is None else [end]
            counts = np.array([len(x) + len(tail) for x in lists], dtype=np.int64)
            return np.array([i for x in lists for i in (*x, *tail)], dtype=np.uint32), counts
        if len(self._place) > KEPT_WORDS:
            self._forget()
        order, words_in = [], []
        for text in texts:
            # A run of white space stays inside one word; all other spaces part words.
            words = _LONE_SPACE.split(text) if _SPACE_RUN.search(text) else text.split(" ")
            # A first word has no space before it; its key starts with one, which no other word has.
            words[0] = " " + words[0]
            order += map(self._place.__getitem__, words)
            words_in.append(len(words))
        if self._place.new:
            self._learn(self._place.new)
            self._place.new = []
        at = np.array(order, dtype=np.int64)
        np.add.at(self._uses, at, 1)
        lengths = self._ends[at + 1] - self._ends[at]
        ids = self._ids[_ranges(self._ends[at], lengths)]
        edges = np.concatenate(([0], np.cumsum(lengths)))[np.cumsum(words_in, dtype=np.int64)]
        counts = np.diff(edges, prepend=0)
        if end is not None:
            ids = np.insert(ids, edges, end).astype(np.uint32)
            counts = counts + 1
        return ids, counts


def _grown(x: np.ndarray, size: int) -> np.ndarray:
    """The array, or one of twice its size or more that starts with it and ends in zeros."""
    return x if size <= len(x) else np.concatenate((x, np.zeros(max(size, 2 * len(x)) - len(x), dtype=x.dtype)))


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers of all ranges in a row."""
    stops = np.cumsum(lengths)
    return np.arange(int(stops[-1]) if len(stops) else 0) + np.repeat(starts - stops + lengths, lengths)


def strings(column) -> list[str]:
    """The texts of an Arrow column; null counts as empty."""
    return pc.fill_null(column, "").to_pylist()
