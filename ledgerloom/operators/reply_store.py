"""Model answers kept under their prompts, so that no finished call is ever paid for twice.

Every answer is written at once, as one small file named after the prompt's digest. A task that Spark
repeats, or a later run over the same documents, finds it there and makes no call.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Iterator

import pandas as pd
import pyarrow.fs as pafs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.model import TextModel


class ReplyStore:
    """Answers in a folder that all workers see."""

    def __init__(self, folder: str):
        self.system, self.folder = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))

    def _path(self, prompt: str) -> str:
        digest = hashlib.sha256(prompt.encode()).hexdigest()
        return f"{self.folder}/{digest[:3]}/{digest}.json"

    def get(self, prompt: str) -> str | None:
        try:
            with self.system.open_input_file(self._path(prompt)) as f:
                kept = json.loads(f.read())
        except (FileNotFoundError, ValueError):  # a file that was cut off counts as none
            return None
        return kept["response"] if kept["prompt"] == prompt else None

    def put(self, prompt: str, response: str) -> None:
        path = self._path(prompt)
        self.system.create_dir(path.rsplit("/", 1)[0], recursive=True)
        with self.system.open_output_stream(path) as f:
            f.write(json.dumps({"prompt": prompt, "response": response}).encode())


def answer_prompts(prompts: DataFrame, client_factory: Callable[[], TextModel], folder: str, attempts: int = 3) -> DataFrame:
    """``prompt, response, calls, error`` for every distinct prompt; only those without a stored answer are sent.

    A failed call is repeated up to ``attempts`` times; ``error`` is the last failure if none succeeded, and the
    next run tries such prompts again. Null prompts are left out.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, client = ReplyStore(folder), None
        for batch in batches:
            rows = []
            for prompt in batch["prompt"]:
                response, calls, error = store.get(prompt), 0, None
                while response is None and calls < attempts:
                    client, calls = client or client_factory(), calls + 1
                    try:
                        response = client.complete(prompt)
                        store.put(prompt, response)
                        error = None
                    except Exception as exc:  # a failed call becomes a row with its reason
                        error = f"{type(exc).__name__}: {exc}"
                rows.append((prompt, response, calls, error))
            yield pd.DataFrame(rows, columns=["prompt", "response", "calls", "error"])

    return prompts.where("prompt is not null").select("prompt").distinct().mapInPandas(run, "prompt string, response string, calls int, error string")


def replay_calls(texts: DataFrame, documents: DataFrame, replies: DataFrame) -> DataFrame:
    """Answer ``texts`` from recorded replies: the n-th call for a text gets the n-th reply to any document with it.

    Calls end with the first reply that has a response. Returns ``text_id, reply_id, calls, response, error``, with
    no reply and 0 calls where none is recorded.
    """
    order = F.struct("replied_at", "reply_id")
    of_text = replies.join(documents.select("doc_id", "text_id"), "doc_id")
    first = of_text.where("response is not null").groupBy("text_id").agg(F.min(order).alias("end"))
    made = of_text.join(first, "text_id", "left").where(F.col("end").isNull() | (order <= F.col("end")))
    last = made.groupBy("text_id").agg(F.count("*").alias("calls"), F.max(F.struct("replied_at", "reply_id", "response", "error")).alias("last"))
    return texts.select("text_id").distinct().join(last, "text_id", "left").select(
        "text_id", "last.reply_id", F.coalesce("calls", F.lit(0)).alias("calls"), "last.response", "last.error")
