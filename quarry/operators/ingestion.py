"""All-or-nothing loading of fetched price histories, with a rejects list.

Each requested ticker is decided on its own: it loads when it is in the
catalog, its chosen response has bars with a close, and no two kept bars
share a date; otherwise it is rejected with the first failing reason. The
decision is one aggregate per ticker over the unpacked bars (a two-level
count finds repeated dates without a distinct count), and the loaded bars
are a semi join with the loaded tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .reshape import asset_labels, chart_bars, latest_response

BAR_COLUMNS = ("ticker", "date", "open", "high", "low", "close", "volume")


def decide_tickers(assets: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per requested ticker: status, reason and quotes; plus the bars of the loaded ones.

    Requested tickers are the subjects of chart responses; the chosen
    response is the status-200 one with the highest attempt, then the latest
    request time.
    """
    charts = responses.where(F.col("endpoint") == "chart")
    requested = charts.select(F.col("subject").alias("ticker")).distinct()
    chosen = latest_response(charts.where(F.col("status") == 200))
    # Stored, so that the decisions and the loaded quotes unpack every payload once.
    bars = materialize(chart_bars(chosen.select("request_id", F.col("subject").alias("ticker"), "body"))[0])
    per_day = bars.groupBy("ticker", "date").agg(F.count(F.lit(1)).alias("n"))
    per_ticker = per_day.groupBy("ticker").agg(F.sum("n").alias("bars"), F.max("n").alias("most"))
    with_result = chosen.select(F.col("subject").alias("ticker"),
                                F.size(F.from_json("body", "struct<chart:struct<result:array<string>>>")
                                       ["chart"]["result"]).alias("_results"))
    catalog = assets.where(F.col("ticker").isNotNull()).select("ticker").distinct() \
        .withColumn("_listed", F.lit(True))
    facts = (requested.join(catalog, "ticker", "left")
             .join(with_result, "ticker", "left")
             .join(per_ticker, "ticker", "left"))
    reason = (F.when(F.col("_listed").isNull(), F.lit("not_in_catalog"))
              .when(F.coalesce(F.col("_results"), F.lit(0)) < 1, F.lit("fetch_failed"))
              .when(F.coalesce(F.col("bars"), F.lit(0)) == 0, F.lit("no_quotes"))
              .when(F.col("most") > 1, F.lit("duplicate_key")))
    # Stored, as the decisions also choose the bars and the labels.
    decided = materialize(facts.select(
        "ticker",
        F.when(reason.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
        reason.alias("reason"),
        F.when(reason.isNull(), F.col("bars")).otherwise(F.lit(0)).cast("bigint").alias("quotes")))
    loaded = decided.where(F.col("status") == "loaded").select("ticker")
    return decided, bars.select(*BAR_COLUMNS).join(loaded, "ticker", "left_semi")


def load_with_rejects(assets: DataFrame, responses: DataFrame) -> dict[str, DataFrame]:
    """The outputs of one load: ``decisions``, ``quotes``, ``assets`` and ``rejects``.

    Loaded assets take their display name and sector from the search payloads.
    """
    decided, bars = decide_tickers(assets, responses)
    loaded = decided.where(F.col("status") == "loaded").select("ticker")
    labels = asset_labels(loaded, responses)
    return {
        "decisions": decided,
        "quotes": bars,
        "assets": labels,
        "rejects": decided.where(F.col("status") == "rejected").select("ticker", "reason"),
    }
