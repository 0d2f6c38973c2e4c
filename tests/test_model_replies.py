"""Paid model calls, the kinds of JSON values, and reports over replies and reviews. All texts are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.documents import gate_variant, salvage_json
from ledgerloom.operators.reply_store import ReplyStore, answer_prompts, replay_calls
from ledgerloom.plans import documents


class Counting:
    """Notes every call in a folder, and fails where the prompt says so."""

    def __init__(self, folder):
        self.folder = folder

    def complete(self, prompt):
        with open(f"{self.folder}/{prompt.split()[0]}", "a") as f:
            f.write("x")
        if "never" in prompt:
            raise ConnectionError("no answer")
        if "stop" in prompt and not os.path.exists(f"{self.folder}/stopped"):
            open(f"{self.folder}/stopped", "w").close()
            os._exit(1)  # the whole worker dies, as when an executor is lost
        return prompt.upper()


def test_a_repeated_task_makes_no_answered_call_again(spark, tmp_path):
    calls, store = tmp_path / "calls", f"{tmp_path}/store"
    calls.mkdir()
    for p in ("p0", "p1"):
        ReplyStore(store).put(p, "kept")
    prompts = spark.createDataFrame([(f"p{i}",) for i in range(9)] * 2 + [("q never",), (None,)], "prompt string")
    folder = str(calls)
    got = {r.prompt: r for r in answer_prompts(prompts, lambda: Counting(folder), store).collect()}
    assert got["p0"].response == "kept" and got["p0"].calls == 0 and got["p5"].response == "P5" and got["p5"].calls == 1
    assert (got["q never"].response, got["q never"].calls, got["q never"].error) == (None, 3, "ConnectionError: no answer")
    assert {p.name: len(p.read_text()) for p in calls.iterdir()} == {f"p{i}": 1 for i in range(2, 9)} | {"q": 3}
    again = {r.prompt: r.calls for r in answer_prompts(prompts, lambda: Counting(folder), store).collect()}
    assert {p for p, n in again.items() if n} == {"q never"}


def test_a_stop_half_way_loses_one_call_at_most(spark, tmp_path):
    calls, store = tmp_path / "calls", f"{tmp_path}/store"
    calls.mkdir()
    folder = str(calls)
    prompts = spark.createDataFrame([(f"p{i}",) for i in range(20)] + [("s stop",)], "prompt string")
    with pytest.raises(Exception):  # local mode gives a task one attempt
        answer_prompts(prompts, lambda: Counting(folder), store).collect()
    got = answer_prompts(prompts, lambda: Counting(folder), store).collect()
    assert len(got) == 21 and all(r.response for r in got)
    made = {p.name: len(p.read_text()) for p in calls.iterdir() if p.name != "stopped"}
    assert made.pop("s") == 2 and sorted(made) == sorted(f"p{i}" for i in range(20))
    assert sum(made.values()) <= 20 + 8  # at most the call that each worker was making


def test_recorded_calls(spark):
    at = lambda s: dt.datetime(2024, 1, 1, 0, 0, s)
    docs = spark.createDataFrame([(1, "a"), (2, "a"), (3, "b"), (4, "c")], "doc_id long, text_id string")
    replies = [(10, 2, at(1), None, "busy"), (11, 1, at(2), "", None), (12, 1, at(3), "late", None), (13, 3, at(1), None, "x"),
               (14, 3, at(1), None, "y"), (15, 99, at(0), "other", None)]
    df = spark.createDataFrame(replies, "reply_id long, doc_id long, replied_at timestamp, response string, error string")
    got = {tuple(r) for r in replay_calls(docs, docs, df).collect()}
    assert got == {("a", 11, 2, "", None), ("b", 14, 2, None, "y"), ("c", None, 0, None, None)}


def test_kinds_of_json_values(spark):
    record = {"invoice_number": '"n"', "invoice_date": '"d"', "vendor": '"v"', "total": "1", "currency": '"c"', "line_items": "[]"}
    kinds = {"5": "int", "5.0": "float", "5e0": "float", "5.5": "float", "true": "bool", "[]": "list", "{}": "dict", "-0.0": "float", "12345678901234567890": "int"}
    cases = [({**record, "vendor": v}, f"$.vendor: expected string, got {k}") for v, k in kinds.items()]
    cases += [({**record, "line_items": "5.0"}, "$.line_items: expected array, got float"), ({**record, "total": '"1"'}, "$.total: expected number, got str"),
              ({**record, "line_items": '[{"description":"d","quantity":1,"unit_price":1},{"description":2.0,"quantity":1,"unit_price":1}]'},
               "$.line_items[1].description: expected string, got float"),
              ({**record, "line_items": "[7.0]"}, "$.line_items[0]: expected object, got float"), (record, None), ({**record, "total": "null"}, "$.total: required field is missing/null")]
    rows = [(i, "{" + ",".join(f'"{k}":{v}' for k, v in r.items()) + "}", None) for i, (r, _) in enumerate(cases)]
    df = salvage_json(spark.createDataFrame(rows, "id int, response string, error string"))
    got = df.select("id", gate_variant(F.col("json_obj"), F.col("json_text")).alias("e")).orderBy("id").collect()
    assert [r.e for r in got] == [e for _, e in cases]


def test_salvaged_objects(spark):
    cases = {'{"a": 1}': ('{"a": 1}', None), 'Here: ```json\n{"a": {"b": 2}}\n``` done': ('{"a": {"b": 2}}', None), "no object": (None, "model response contained no JSON object"),
             '{"a": 1': (None, "model response contained no JSON object"), 'x {"a": } y': ('{"a": }', "malformed JSON"), "{1} and {2}": ("{1} and {2}", "malformed JSON"), "": (None, "model response contained no JSON object")}
    rows = spark.createDataFrame([(t, None) for t in cases] + [(None, "timeout")], "response string, error string")
    got = {r.response: (r.json_text, r.salvage_error) for r in salvage_json(rows).collect()}
    assert got == cases | {None: (None, "timeout")}


def test_thresholds_agree_with_single_runs(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    rows = {r.review_threshold: r for r in documents.review_threshold_sweep(spark, root).collect()}
    assert len(rows) == 8
    for t in (0.85, 1.0):
        one = documents.invoice_triage_summary(spark, root, t).first()
        assert (rows[t].needs_review, rows[t].auto_approved) == (one.needs_review, one.auto_approved)


def test_replayed_extraction_equals_the_latest_reply_where_there_is_one(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r.doc_id: r for r in documents.extract_with_model(spark, root).collect()}
    latest = {r.doc_id: r for r in documents.process_model_replies(spark, root).collect()}
    assert got.keys() == latest.keys()
    same = [i for i in got if got[i].reply_id == latest[i].reply_id]
    assert len(same) > len(got) / 2
    assert all((got[i].status, got[i].error, got[i].confidence) == (latest[i].status, latest[i].error, latest[i].confidence) for i in same)


def test_the_gate_reads_each_member_once():
    # Each member's type is looked up in one place, those of the record and of its items.
    gate = str(gate_variant(F.col("json_obj"), F.col("json_text")))
    assert gate.count("schema_of_variant") == 1 + 6 + 1 + 3
