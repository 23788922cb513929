"""Accounts seen over their whole history: shared devices and addresses, jumps between countries, and what came before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskledger.functions.graphs import SPREAD, connected_components
from riskledger.functions.money import UNITS, large_money, mean_2dp, money
from riskledger.operators.running import running
from riskledger.schema import DAY, KEY

#: The fields that link two accounts when both have the same value.
LINKING_FIELDS = ("device_id", "ip_address")


def linked_accounts(cleaned: DataFrame, fields: tuple[str, ...] = LINKING_FIELDS) -> DataFrame:
    """Groups of accounts that are connected through shared values, directly or through other accounts.

    Returns ``user_id``, ``group_id`` (the group's smallest account) and ``group_users`` for every account in a
    group of two or more. Null, empty and blank values link nobody, and values of different fields never match.

    Accounts with one value are linked to the smallest of them, not to each other, in two steps: first within
    one of several parts, then across the parts. So a value shared by a million accounts gives a million links
    and is never handled by one task.
    """
    values = F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(f).alias("value")) for i, f in enumerate(fields)]))
    uses = cleaned.select("user_id", values.alias("_use")).select("user_id", "_use.*").where(F.trim("value") != "")
    heads = uses.withColumn("part", F.pmod(F.xxhash64("user_id"), F.lit(SPREAD))).distinct()
    links = []
    for keys in (["field", "value", "part"], ["field", "value"]):
        firsts = heads.groupBy(*keys).agg(F.min("user_id").alias("first"))
        links.append(heads.join(firsts, keys).select(F.col("user_id").alias("a"), F.col("first").alias("b")))
        heads = firsts.withColumnRenamed("first", "user_id")
    groups = connected_components(links[0].union(links[1]))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_users"))
    return groups.join(sizes, "component").select(F.col("node").alias("user_id"), F.col("component").alias("group_id"), "group_users")


def country_hops(cleaned: DataFrame) -> DataFrame:
    """Payments made in another country than the same account's payment just before, on whatever day that was.

    Payments are ordered by time, then transaction id; those without a time or country are left out. Returns
    ``transaction_id``, ``user_id``, ``previous_id``, ``from_country``, ``to_country`` and ``gap_seconds``.
    """
    order = ("timestamp", KEY)
    rows = cleaned.where(F.col(DAY).isNotNull() & F.col("transaction_country").isNotNull()).select("user_id", *order, "transaction_country")
    placed = running(rows, ["user_id"], order, latest={"before": F.struct(*order, "transaction_country")})
    return placed.where("before.transaction_country != transaction_country").select(
        KEY,
        "user_id",
        F.col(f"before.{KEY}").alias("previous_id"),
        F.col("before.transaction_country").alias("from_country"),
        F.col("transaction_country").alias("to_country"),
        (F.unix_seconds("timestamp") - F.unix_seconds("before.timestamp")).alias("gap_seconds"),
    )


def history_features(scored: DataFrame) -> DataFrame:
    """What each payment's account had done strictly before it, as features that never look ahead.

    One row for each scored row: ``prior_txns``, ``prior_mean`` and ``idle_seconds`` (null without history),
    ``prior_devices``, whether device, country and merchant are new to the account (null if the row has none),
    ``ip_users``, the other accounts that used the address before, and the label.

    Payments of one account at one instant share their history, so histories are summed over instants. A value is new
    where its first instant is the row's own; joining on the instant keeps frequent values apart.
    """
    fields = ("device_id", "transaction_country", "merchant", "ip_address")
    user_at, ip_at = ["user_id", "timestamp"], ["ip_address", "timestamp"]
    uses = scored.select(*user_at, F.explode(F.array(*[F.struct(F.lit(i).alias("field"), F.col(f).alias("value")) for i, f in enumerate(fields)])).alias("use"))
    first_uses = uses.where("use.value is not null").groupBy("user_id", "use").agg(F.min("timestamp").alias("timestamp"))
    started = first_uses.groupBy(*user_at).agg(F.collect_list("use").alias("started"), F.count_if(F.expr("use.field = 0")).alias("new_devices"))

    units = (money("amount") * UNITS).cast("decimal(28,0)")
    new_devices = started.select(*user_at, "new_devices")
    instants = scored.groupBy(*user_at).agg(F.count("*").alias("n"), F.sum(units).alias("units"), F.sum(large_money("amount")).alias("large")).join(new_devices, user_at, "left")
    sums = {"prior_txns": F.col("n"), "prior_units": F.col("units"), "prior_large": F.col("large"), "prior_devices": F.col("new_devices")}
    history = running(instants, ["user_id"], ["timestamp"], sums, {"last": F.col("timestamp")}).drop("n", "units", "large", "new_devices")

    users = first_uses.where("use.field = 3").select(F.col("use.value").alias("ip_address"), "timestamp", F.lit(1).alias("new_users"))
    seen = scored.where("ip_address is not null").select(*ip_at, F.lit(0).alias("new_users"))
    addresses = users.union(seen).groupBy(*ip_at).agg(F.sum("new_users").alias("new_users"))
    on_address = running(addresses, ["ip_address"], ["timestamp"], {"earlier_users": F.col("new_users")}).drop("new_users")

    def is_new(i: int) -> Column:
        use = F.struct(F.lit(i).alias("field"), F.col(fields[i]).alias("value"))
        return F.when(F.col(fields[i]).isNotNull(), F.coalesce(F.array_contains("started", use), F.lit(False)))

    rows = scored.select(KEY, *user_at, *fields, "is_fraud_label").join(history, user_at).join(started.select(*user_at, "started"), user_at, "left")
    # All that the account's history says is worked out here, so that only results move on to the addresses.
    described = rows.select(
        KEY,
        *ip_at,
        "prior_txns",
        F.when(F.col("prior_txns") > 0, mean_2dp("prior_units", "prior_large", "prior_txns")).alias("prior_mean"),
        (F.unix_seconds("timestamp") - F.unix_seconds("last")).alias("idle_seconds"),
        "prior_devices",
        is_new(0).alias("new_device"),
        is_new(1).alias("new_country"),
        is_new(2).alias("new_merchant"),
        F.when(is_new(3), 0).otherwise(1).alias("own_use"),
        "is_fraud_label",
    )
    ip_users = (F.col("earlier_users") - F.col("own_use")).alias("ip_users")
    features = ("prior_txns", "prior_mean", "idle_seconds", "prior_devices", "new_device", "new_country", "new_merchant")
    return described.join(on_address, ip_at, "left").select(KEY, *features, ip_users, "is_fraud_label")


def user_velocity_profile(scored: DataFrame) -> DataFrame:
    """For each account and ten-minute count: its payments with that count, and the days on which it was the largest.

    So for any threshold, the payments and days that the velocity rule would catch are sums over larger counts.
    """
    count = "txn_count_10min"
    per_day = scored.groupBy("user_id", DAY, count).agg(F.count("*").alias("txns"))
    # A day has at most one row for each distinct count.
    peak = F.col(count) == F.max(count).over(Window.partitionBy("user_id", DAY))
    return per_day.withColumn("peak", peak.cast("long")).groupBy("user_id", count).agg(F.sum("txns").alias("txns"), F.sum("peak").alias("peak_days"))
