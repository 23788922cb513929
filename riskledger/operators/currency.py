"""Amounts in US dollars at the exchange rate of their moment, and the score that follows from them."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskledger.config import DEFAULT_RULES, RuleConfig
from riskledger.operators import rules as scoring
from riskledger.operators.running import running
from riskledger.schema import DAY, KEY

DOLLARS = "USD"


def _code(currency: str = "currency") -> Column:
    """A currency code with a to z in upper case; other letters stay as they are."""
    return F.translate(currency, ascii_lowercase, ascii_uppercase)


def score_in_dollars(scored: DataFrame, quotes: DataFrame, rules: RuleConfig = DEFAULT_RULES) -> DataFrame:
    """Each scored row's amount in dollars, the quote used, and its score with that amount in the rules.

    ``quotes`` holds ``quote_id``, ``currency``, ``quoted_at`` and ``usd_per_unit``. A row takes its currency's latest
    quote at or before its own time, the greatest id among those of one instant; quotes without a finite rate above 0
    don't count. Dollar amounts stay as they are. Without a currency or a quote the amount and score are unknown.

    Payments and quotes are put in one order of time, so each is read once, however many quotes there are.
    Only foreign payments take part. ``scored`` is read twice.
    """
    counts = ("flag_geo_anomaly", "txn_count_10min", "merchant_repeat_count")
    rows = scored.select(KEY, DAY, "timestamp", "amount", _code().alias("code"), *counts)
    is_foreign = F.coalesce(F.col("code") != DOLLARS, F.lit(False))
    usable = quotes.where((F.col("usd_per_unit") > 0) & (F.col("usd_per_unit") < float("inf")))
    offers = usable.select(_code().alias("code"), F.col("quoted_at").alias("timestamp"), F.struct("quoted_at", "quote_id", "usd_per_unit").alias("offer"))
    # At one instant, quotes come before payments.
    events = offers.withColumn("paid", F.lit(0)).unionByName(rows.where(is_foreign).withColumn("paid", F.lit(1)), allowMissingColumns=True)
    priced = running(events, ["code"], ["timestamp", "paid", KEY], latest={"quote": F.col("offer")}, slice="minute").where("paid = 1")
    foreign = priced.select(*rows.columns, "quote.quote_id", (F.col("amount") * F.col("quote.usd_per_unit")).alias("amount_usd"))
    others = rows.where(~is_foreign).select("*", F.lit(None).cast("string").alias("quote_id"), F.when(F.col("code") == DOLLARS, F.col("amount")).alias("amount_usd"))
    converted = foreign.unionByName(others).withColumn("amount", F.col("amount_usd"))
    flagged = (
        converted.transform(scoring.flag_high_amount, rules)
        .transform(scoring.flag_velocity, rules)
        .transform(scoring.flag_merchant_abuse, rules)
        .transform(scoring.weighted_score, rules)
        .transform(scoring.flag_by_score, rules)
    )
    return flagged.select(KEY, DAY, "amount_usd", "quote_id", "fraud_score", "is_flagged_fraud")
