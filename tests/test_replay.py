"""Replayed fetches; the responses are made up for the test."""

from ledgerloom.plans import extras


def test_web_pages_come_from_recorded_responses(spark, monkeypatch):
    urls = ["http://a.example/ok", "http://a.example/late", "http://a.example/never", "http://a.example/none"]
    latin = "text/html; charset=ISO-8859-1"
    responses = [(9, urls[1], 200, latin, "é".encode("latin-1")), (2, urls[1], None, None, None), (3, urls[1], 503, None, b"busy"),
                 (4, urls[0], 200, None, "ü".encode())] + [(10 + i, urls[2], 500 if i < 3 else 200, None, b"x") for i in range(4)]

    class Stored:
        def __init__(self, *_):
            self.crawl_targets = spark.createDataFrame(list(enumerate(urls)), "target_id long, url string")
            self.robots_files = None
            self.stored_responses = spark.createDataFrame(
                responses, "response_id long, url string, http_status int, content_type string, body binary")

    monkeypatch.setattr(extras, "Tables", Stored)
    monkeypatch.setattr("ledgerloom.operators.listings.robots_rules", lambda files: None)
    monkeypatch.setattr("ledgerloom.operators.listings.robots_decisions", lambda t, rules: t.selectExpr("*", "true as allowed"))
    got = sorted((r.target_id, r.http_status, r.html, r.attempts, r.error) for r in extras.fetch_pages(spark, "").collect())
    assert got == [(0, 200, "ü", 1, None), (1, 200, "é", 3, None), (2, 500, None, 3, "OSError: HTTP 500"),
                   (3, None, None, 0, "LookupError: no recorded response")]
