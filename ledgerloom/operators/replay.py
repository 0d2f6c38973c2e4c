"""Answering queued URLs from recorded responses, with the retries of a live fetch."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ledgerloom.operators.fetch import ATTEMPTS, COLUMNS, decode_body


def replay_pages(targets: DataFrame, responses: DataFrame, attempts: int = ATTEMPTS) -> DataFrame:
    """``target_id, url`` in; one page row per target out, as ``fetch_pages`` gives it.

    A URL's responses are its attempts, in the order of ``response_id``. The first success counts,
    or else the last attempt. URLs without a response have no attempt and an error.
    """

    @F.pandas_udf("string")
    def decode(body: pd.Series, content_type: pd.Series) -> pd.Series:
        return pd.Series([None if b is None else decode_body(b, c) for b, c in zip(body, content_type)], dtype=object)

    url = W.partitionBy("url")
    good = F.coalesce(F.col("http_status") < 400, F.lit(False))
    answers = (responses.withColumn("attempts", F.row_number().over(url.orderBy("response_id"))).where(F.col("attempts") <= attempts)
               .withColumn("_last", F.coalesce(F.min(F.when(good, F.col("attempts"))).over(url), F.max("attempts").over(url)))
               .where("attempts = _last")
               .select("url", "http_status", "attempts", "content_type", F.when(good, F.coalesce("body", F.lit(b""))).alias("body")))
    error = (F.when(F.col("attempts").isNull(), "LookupError: no recorded response")
             .when(F.col("http_status").isNull(), "ConnectionError: connection failed")
             .when(F.col("http_status") >= 400, F.concat(F.lit("OSError: HTTP "), F.col("http_status").cast("string"))))
    return (targets.join(answers, "url", "left").withColumn("html", decode("body", "content_type")).withColumn("error", error)
            .withColumn("attempts", F.coalesce("attempts", F.lit(0))).select(*COLUMNS))
