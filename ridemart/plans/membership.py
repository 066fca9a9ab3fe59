"""Whether riders were members when they rode, from the accounts they had."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def rider_accounts(riders: DataFrame) -> DataFrame:
    """``(rider, accounts)``: each rider's accounts as ``(first_day, end, is_member)``.

    Rows with the same id and account start are versions of one account, which
    is a member's if any version says so, since leaving resets the flag. It ends
    with its latest end date; without one it is open. A rider has few accounts,
    so they fit one row.
    """
    known = riders.where("rider_id IS NOT NULL AND account_start IS NOT NULL")
    accounts = known.groupBy("rider_id", "account_start").agg(
        F.max("account_end").alias("end"), F.coalesce(F.bool_or("is_member"), F.lit(False)).alias("is_member"))
    account = F.struct(F.col("account_start").alias("first_day"), "end", "is_member")
    return accounts.groupBy(F.col("rider_id").alias("rider")).agg(F.collect_list(account).alias("accounts"))


def membership_at_ride(trips: DataFrame, riders: DataFrame) -> DataFrame:
    """``(trip_id, rider_id, was_member)`` for every ride, re-sent ones once.

    ``was_member`` tells if a member account of the rider was running on the day
    the ride started; NULL without a start, a rider or any account.
    """
    rides = trips.select("trip_id", "rider_id", F.to_date("started_at").alias("day")).dropDuplicates(["trip_id"])

    def runs(account):
        return account["is_member"] & (account["first_day"] <= F.col("day")) & (account["end"].isNull() | (F.col("day") < account["end"]))

    accounts = rider_accounts(riders)
    joined = rides.join(accounts, F.col("rider_id") == F.col("rider"), "left")
    return joined.select("trip_id", "rider_id", F.when(F.col("day").isNotNull() & F.col("accounts").isNotNull(), F.exists("accounts", runs)).alias("was_member"))
