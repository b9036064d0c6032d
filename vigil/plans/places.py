"""The place of a login's source address, from a table of address ranges.

Ranges are looked up once per distinct address.  Addresses and range starts are dealt by the
first two numbers of the address, which leaves at most 65,536 of each to a group, and a window
gives every address the last range that starts at or before it.  No pairs of addresses and
ranges are formed, and an address with a large share of all logins is looked up once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vigil.functions import nan_to_null
from vigil.operators.joins import left_join_on_key

PLACE = ["latitude", "longitude", "country", "city"]
NUMBER = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4 = rf"\A{NUMBER}(\.{NUMBER}){{3}}\z"


def ipv4_number(address: Column) -> Column:
    """An IPv4 address in plain dotted form as a number; NULL for any other text."""
    parts = F.split(address, r"\.")
    number = sum((F.get(parts, F.lit(i)).try_cast("long") * 256 ** (3 - i) for i in range(1, 4)), F.get(parts, F.lit(0)).try_cast("long") * 256 ** 3)
    return F.when(address.rlike(IPV4), number)


def ranges_from_logins(logins: DataFrame) -> DataFrame:
    """Address ranges (``first, last`` and the place) made from logins whose position is known.

    Each address starts a range that ends before the next one, within the same first number.
    Its place is that of the latest login from it.
    """
    located = logins.where(nan_to_null("latitude").isNotNull() & nan_to_null("longitude").isNotNull())
    starts = located.withColumn("first", ipv4_number(F.col("ip_address"))).where(F.col("first").isNotNull()).groupBy("first").agg(
        F.max_by(F.struct(*PLACE), F.struct("timestamp", "login_id")).alias("place")
    )
    network = F.shiftright("first", 24)
    following = F.lead("first").over(Window.partitionBy(network).orderBy("first"))
    return starts.select("first", F.coalesce(following, (network + 1) * 2**24).alias("next"), "place.*").select(
        "first", (F.col("next") - 1).alias("last"), *PLACE
    )


def geolocate_logins(logs: DataFrame, ranges: DataFrame) -> DataFrame:
    """Every login with the place of the range that holds its address, NULL if there is none.

    ``ranges`` holds ``first`` and ``last`` address as numbers, both included, and the place;
    ranges don't overlap.  One that spans several groups of addresses starts anew in each.
    """
    block = F.explode(F.sequence(F.shiftright("first", 16), F.shiftright("last", 16)))
    pieces = ranges.select("*", block.alias("block")).select(
        "block", F.greatest("first", F.col("block") * 65536).alias("number"), F.struct("last", *PLACE).alias("range")
    )
    addresses = logs.select("ip_address").distinct().withColumn("number", ipv4_number(F.col("ip_address"))).where("number IS NOT NULL")
    upto = Window.partitionBy("block").orderBy("number", F.col("range").isNull())
    found = addresses.withColumn("block", F.shiftright("number", 16)).unionByName(pieces, allowMissingColumns=True).select(
        "ip_address", "number", F.last("range", ignorenulls=True).over(upto).alias("range")
    ).where("ip_address IS NOT NULL AND number <= range.last")
    return left_join_on_key(logs.select("login_id", "ip_address"), found.select("ip_address", *(f"range.{c}" for c in PLACE)), "ip_address").select(
        "login_id", "ip_address", *PLACE
    )
