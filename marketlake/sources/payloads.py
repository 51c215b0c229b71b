"""Raw API payloads landed as text: unwrap the array each response carries.

News responses carry their articles under ``feed``, market-hours responses
under ``markets``.  A missing key, an empty list, a null or an unparseable
body yields no rows; the parse is done by ``from_json`` inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NEWS_ARTICLE = (
    "struct<title:string,url:string,time_published:string,authors:array<string>,summary:string,source:string,"
    "category_within_source:string,source_domain:string,"
    "topics:array<struct<topic:string,relevance_score:string>>,overall_sentiment_score:double,"
    "overall_sentiment_label:string,ticker_sentiment:array<struct<ticker:string,relevance_score:string,"
    "ticker_sentiment_score:string,ticker_sentiment_label:string>>>"
)
MARKET = (
    "struct<market_type:string,region:string,primary_exchanges:string,local_open:string,local_close:string,"
    "current_status:string,notes:string>"
)


def unwrap(responses: DataFrame, body_col: str, key: str, element: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per element of ``body[key]`` with the element's fields (plus ``keep`` columns)."""
    parsed = responses.select(*keep, F.from_json(body_col, f"struct<{key}: array<{element}>>").getField(key).alias("_a"))
    return parsed.select(*keep, F.explode("_a").alias("_e")).select(*keep, "_e.*")


def read_news_feed(responses: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Articles of landed news responses (``feed`` array)."""
    return unwrap(responses, body_col, "feed", NEWS_ARTICLE, keep)


def read_market_feed(responses: DataFrame, body_col: str = "body", keep: tuple[str, ...] = ()) -> DataFrame:
    """Markets of landed market-hours responses (``markets`` array)."""
    return unwrap(responses, body_col, "markets", MARKET, keep)
