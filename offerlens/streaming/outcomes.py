"""Tell for each request whether it led to an opened offer, while both logs arrive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from offerlens.operators.requests import resolve_requests, utc_day
from offerlens.streaming.batches import BatchLog

# A click belongs to its request for this long.
CLICK_WITHIN = "INTERVAL 24 HOURS"

_DAY = T.StructField("day", T.IntegerType())
REQUESTS = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("asked_at", T.TimestampType()),
                         _DAY])
CLICKS = T.StructType([T.StructField("click_id", T.LongType()), T.StructField("query_id", T.LongType()),
                       T.StructField("offer_id", T.StringType()), T.StructField("clicked_at", T.TimestampType()),
                       _DAY])
OUTCOMES = T.StructType([T.StructField("query_id", T.LongType()), T.StructField("asked_at", T.TimestampType()),
                         T.StructField("clicks", T.LongType()), T.StructField("offers", T.LongType()),
                         T.StructField("first_click_at", T.TimestampType())])


def request_outcomes(requests: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clicks, distinct offers and first click of each request, zero without clicks.

    A click counts from the moment of asking until 24 hours later.
    """
    asked = requests.select(F.col("query_id").alias("asked_id"), "asked_at")
    belongs = ((F.col("asked_id") == F.col("query_id")) & (F.col("clicked_at") >= F.col("asked_at"))
               & (F.col("clicked_at") <= F.col("asked_at") + F.expr(CLICK_WITHIN)))
    return (asked.join(clicks, belongs, "left").groupBy(F.col("asked_id").alias("query_id"), "asked_at")
            .agg(F.count("click_id").alias("clicks"), F.count_distinct("offer_id").alias("offers"),
                 F.min("clicked_at").alias("first_click_at")))


def _days(rows: DataFrame) -> list[int]:
    """The days ``rows`` fall on; a batch spans few, and a log no more than its age."""
    return [r["day"] for r in rows.select("day").distinct().collect()]


class RequestOutcomes:
    """Keeps one outcome per request as request rows and clicks come in.

    Both logs are stored by UTC day.  A click and its request are at most a day
    apart, so a batch reads only the days beside its own.  Each batch writes anew
    the outcomes it touches.  A request only gains clicks, so of its outcomes the
    one with the most clicks is current, whichever log ran ahead.  The two streams
    run one after the other, so that each batch sees all the rows of the other log.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.requests = BatchLog(spark, f"{root}/requests", REQUESTS, ("day",))
        self.clicks = BatchLog(spark, f"{root}/clicks", CLICKS, ("day",))
        self.asked_outcomes = BatchLog(spark, f"{root}/outcomes/requests", OUTCOMES)
        self.click_outcomes = BatchLog(spark, f"{root}/outcomes/clicks", OUTCOMES)

    @staticmethod
    def _on(days: list[int], before: int, after: int) -> Column:
        return F.col("day").isin(sorted({d + k for d in days for k in range(-before, after + 1)}))

    @staticmethod
    def _with_day(rows: DataFrame, at: str) -> DataFrame:
        return rows.withColumn("day", F.unix_date(utc_day(at)))

    def handle_requests(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds request rows the stream has not seen before."""
        self.requests.write(self._with_day(resolve_requests(batch), "asked_at"), batch_id)
        own = self.requests.read().where(F.col("batch_id") == batch_id)
        clicks = self.clicks.read().where(self._on(_days(own), 0, 1))
        self.asked_outcomes.write(request_outcomes(own, clicks), batch_id)

    def handle_clicks(self, batch: DataFrame, batch_id: int) -> None:
        """``batch`` holds clicks the stream has not seen before."""
        self.clicks.write(self._with_day(batch.where("query_id is not null"), "clicked_at"), batch_id)
        own = self.clicks.read().where(F.col("batch_id") == batch_id)
        days = _days(own)
        touched = self.requests.read().where(self._on(days, 1, 0)).join(own, "query_id", "left_semi")
        clicks = self.clicks.read().where(self._on(days, 1, 1))
        self.click_outcomes.write(request_outcomes(touched, clicks), batch_id)

    def result(self) -> DataFrame:
        outcomes = self.asked_outcomes.read().unionByName(self.click_outcomes.read())
        current = F.max_by(F.struct("asked_at", "clicks", "offers", "first_click_at"), "clicks")
        return outcomes.groupBy("query_id").agg(current.alias("o")).select("query_id", "o.*")
