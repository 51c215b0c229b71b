"""Daily-bar API responses: unwrap, type and quarantine.

A response body is a JSON object whose ``results`` array holds one object per
bar.  Bar fields ``T`` (ticker) and ``t`` (epoch ms) differ only by case, so
the array is parsed as ``array<map<string,string>>``: map keys are
case-sensitive and every value arrives as its raw JSON text, which also
accepts quoted numbers.  The session's case sensitivity is never changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.functions import numeric_text, round_half_even_long, utc_date_of_epoch_ms
from marketlake.functions.json import STRICT, in_brackets, json_value

BAR = "map<string,string>"

# Fields every loadable bar must carry, and those among them that are numbers.
REQUIRED_FIELDS = ("T", "v", "vw", "o", "c", "h", "l", "t", "n")
NUMERIC_FIELDS = ("v", "vw", "o", "c", "h", "l", "t", "n")


def _get(m: Column, k: str) -> Column:
    return F.try_element_at(m, F.lit(k))


def _spread(responses: DataFrame) -> DataFrame:
    """Spread responses evenly over at least as many tasks as the cluster has cores.

    The number of splits of a landed feed doesn't tell how its rows are dealt: those of one row group are all read by one
    task, and a body costs far more to parse than to move.
    """
    cores = responses.sparkSession.sparkContext.defaultParallelism
    return responses.repartition(max(cores, responses.rdd.getNumPartitions()), "response_id")


def bars_of(body: Column) -> Column:
    """The bars of a response body, one for each element of ``results``; null if it is not valid JSON or has none.

    An element that is no object has no fields.  It makes the direct reading of the whole array fail, so only then
    are the elements read one by one.
    """

    def results(kind: str) -> Column:
        bodies = F.from_json(in_brackets(body), f"array<struct<results: array<{kind}>>>", STRICT)
        # Through a lambda, so that the body isn't parsed again for each use.
        return F.transform(F.array(bodies), lambda b: F.when(F.size(b) == 1, F.get(b, 0)["results"]))[0]

    return F.coalesce(results(BAR), F.transform(results("string"), lambda e: F.from_json(e, BAR, STRICT)))


_META = ("response_id", "request_date", "fetched_at", "pos")
# Column names for the fields; T and t need names that differ beyond case.
_RAW = {"T": "x_ticker", "v": "x_v", "vw": "x_vw", "o": "x_o", "c": "x_c", "h": "x_h", "l": "x_l",
        "t": "x_epoch", "n": "x_n", "otc": "x_otc"}
_NUM = {k: "n" + _RAW[k][1:] for k in NUMERIC_FIELDS}


def bar_fields(m: Column) -> Column:
    """Ticker, OTC mark and numbers of a bar, and whether a required field is missing.

    They are read before the bars become rows, so a later filter on them uses the values instead of reading them again.
    """
    return F.struct(
        _get(m, "T").alias("ticker"),
        _get(m, "otc").alias(_RAW["otc"]),
        F.greatest(*[_get(m, k).isNull() for k in REQUIRED_FIELDS]).alias("_missing"),
        *[numeric_text(_get(m, k)).alias(_NUM[k]) for k in NUMERIC_FIELDS],
    )


def bar_elements(responses: DataFrame) -> DataFrame:
    """One row per element of ``results`` of each 200 response with a parseable body.

    Columns: response_id, request_date, fetched_at, pos, bar (the struct of ``bar_fields``).
    """
    ok = _spread(responses.where(F.col("status_code") == 200).where(F.col("body").isNotNull()))
    results = F.transform(bars_of(F.col("body")), bar_fields)
    parsed = ok.select("response_id", "request_date", "fetched_at", results.alias("results"))
    # Before an inner explode Spark would filter on the size of ``results``, and parse every body once more for that.
    each = parsed.select("response_id", "request_date", "fetched_at", F.posexplode_outer("results").alias("pos", "bar"))
    return each.where(F.col("pos").isNotNull())


def _typed(e: DataFrame) -> DataFrame:
    """The bars' fields checked and typed."""
    nums = e.select(*_META, "bar.*")
    problem = F.when(F.col("_missing"), F.lit("missing_field")).when(
        F.greatest(*[F.col(_NUM[k]).isNull() for k in NUMERIC_FIELDS]), F.lit("bad_number")
    )
    return nums.select(
        *_META,
        "ticker",
        F.col(_NUM["t"]).try_cast("bigint").alias("epoch_ms"),
        round_half_even_long(F.col(_NUM["v"])).alias("volume"),
        F.col(_NUM["vw"]).alias("volume_weighted"),
        F.col(_NUM["o"]).alias("open"),
        F.col(_NUM["c"]).alias("close"),
        F.col(_NUM["h"]).alias("high"),
        F.col(_NUM["l"]).alias("low"),
        F.col(_NUM["n"]).try_cast("bigint").alias("num_of_trades"),
        F.when(F.lower(_RAW["otc"]) == "true", F.lit(True)).alias("is_otc"),
        problem.alias("problem"),
    )


def parse_bar_responses(responses: DataFrame) -> DataFrame:
    """One typed row per complete bar, with its response id and fetch time.

    ``volume`` is ``v`` rounded half to even; ``trade_date`` is the UTC date of
    ``t``; ``is_otc`` is true or null.  Repeated bars stay repeated.  ``pos`` is
    the element's position in its response (a stable tie-break).
    """
    typed = _typed(bar_elements(responses)).where(F.col("problem").isNull())
    return typed.select(
        "response_id",
        "fetched_at",
        "ticker",
        utc_date_of_epoch_ms("epoch_ms").alias("trade_date"),
        "epoch_ms",
        "volume",
        "volume_weighted",
        "open",
        "close",
        "high",
        "low",
        "num_of_trades",
        "is_otc",
        "pos",
    )


def bar_rejects(responses: DataFrame) -> DataFrame:
    """Rejected responses and bars with a reason.

    ``http_error`` for a non-200 status, ``invalid_json`` for a 200 with a null
    or unparseable body, ``missing_field`` / ``bad_number`` for bars.
    """
    bad_resp = responses.select(
        "response_id",
        "request_date",
        F.lit(None).cast("string").alias("ticker"),
        F.when(F.col("status_code") != 200, F.lit("http_error"))
        .when(json_value(F.col("body")).isNull(), F.lit("invalid_json"))
        .alias("reason"),
    ).where(F.col("reason").isNotNull())
    bad_bars = (
        _typed(bar_elements(responses))
        .where(F.col("problem").isNotNull())
        .select("response_id", "request_date", "ticker", F.col("problem").alias("reason"))
    )
    return bad_resp.unionByName(bad_bars)
