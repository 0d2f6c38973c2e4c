"""Fetching with transports and a clock built for the tests."""

import pytest

from ledgerloom.operators.fetch import LocalFileTransport, fetch_in_turn, fetch_pages


class Pages:
    def get(self, url, timeout):
        return (404, None, b"") if url.endswith("/0") else (200, None, url.encode())


class Clock:
    """Time passes only while somebody sleeps, and a little with every request."""

    def __init__(self):
        self.now, self.asked = 100.0, []

    def monotonic(self):
        return self.now

    def sleep(self, seconds):
        self.now += seconds

    def get(self, url, timeout):
        self.asked.append((url, self.now))
        self.now += 0.1
        return (503 if "busy" in url else 200), None, b"x"


def test_pages_of_a_host_are_streamed_in_order(spark):
    targets = spark.createDataFrame([(i, f"http://{'ab'[i % 2]}.example/{i}") for i in range(2500)], "target_id long, url string")
    pages = fetch_pages(targets, Pages, pause_s=0, backoff_s=0)
    plan = pages._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
    got = pages.collect()
    assert len(got) == 2500 and all(r.html == r.url for r in got if r.target_id)
    assert [(r.http_status, r.attempts, r.error) for r in got if r.target_id == 0] == [(404, 3, "OSError: HTTP 404")]
    for host in (0, 1):
        ids = [r.target_id for r in got if r.target_id % 2 == host]
        assert ids == sorted(ids)


def test_other_hosts_are_served_while_one_rests():
    clock = Clock()
    urls = [(i, f"http://{h}/{i}", h) for i, h in enumerate(["a", "b", "busy", "a", "c", "a", "a"])]
    got = list(fetch_in_turn(urls, clock, pause_s=1.0, backoff_s=2.0, attempts=3, timeout_s=1, clock=clock))
    assert sorted(r[0] for r in got) == list(range(7))
    assert [r[4:] for r in got if r[0] == 2] == [(3, "OSError: HTTP 503")]
    times = {}
    for url, at in clock.asked:
        times.setdefault(url.split("/")[2], []).append(at)
    gaps = {h: [b - a for a, b in zip(t, t[1:])] for h, t in times.items()}
    assert all(g >= 1.099 for g in gaps["a"]) and [round(g, 1) for g in gaps["busy"]] == [2.1, 4.1]
    assert clock.now - 100 < 7  # waiting for one host after the other would take over 10 s


@pytest.mark.parametrize("look_ahead", [1, 2, 100])
def test_a_host_rests_even_if_its_next_url_comes_later(monkeypatch, look_ahead):
    monkeypatch.setattr("ledgerloom.operators.fetch.LOOK_AHEAD", look_ahead)
    clock = Clock()
    urls = [(i, f"http://{'ab'[i % 2]}/{i}", "ab"[i % 2]) for i in range(10)]
    assert len(list(fetch_in_turn(urls, clock, 1.0, 2.0, 3, 1, clock))) == 10
    for host in "ab":
        at = [t for url, t in clock.asked if f"//{host}/" in url]
        assert all(b - a >= 1.099 for a, b in zip(at, at[1:]))


def test_local_pages_stay_in_their_folder(tmp_path):
    (tmp_path / "pages").mkdir()
    (tmp_path / "pages" / "a b.html").write_text("in")
    (tmp_path / "secret").write_text("out")
    pages = LocalFileTransport(f"{tmp_path}/pages")
    assert pages.get(f"file://{tmp_path}/pages/a%20b.html", 1)[2] == b"in"
    for url in (f"file://{tmp_path}/secret", f"{tmp_path}/pages/../secret"):
        with pytest.raises(PermissionError):
            pages.get(url, 1)
