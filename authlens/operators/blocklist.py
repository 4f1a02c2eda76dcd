"""Networks to block: as wide as possible around attacking addresses, without any trusted one.

Addresses are put into numeric order.  The trusted address that shares most
leading bits with an attacker is its nearest trusted neighbour on one of the
two sides, so the widest safe network follows from two neighbours per address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.events import FAILED_LOGON, SUCCESSFUL_LOGON
from authlens.functions.ips import with_address_bits
from authlens.operators import bursts
from authlens.operators.numbering import with_nearest

#: The widest networks that are blocked, as numbers of leading bits.
WIDEST_IPV4, WIDEST_IPV6 = 24, 64


def _leading_zeros(bits: Column) -> Column:
    return F.when(bits == 0, 64).otherwise(64 - F.length(F.bin(bits)))


def _shared_bits(other: str) -> Column:
    """How many leading bits an address shares with the one in the struct ``other``; -1 without one of its family."""
    high = F.col("high").bitwiseXOR(F.col(f"{other}.high"))
    low = F.col("low").bitwiseXOR(F.col(f"{other}.low"))
    shared = F.when(high != 0, _leading_zeros(high)).otherwise(64 + _leading_zeros(low))
    return F.when(F.col(f"{other}.family") == F.col("family"), shared).otherwise(-1)


def _network_text() -> Column:
    """The network of ``family``, ``high``, ``low`` and ``bits`` as text."""
    digits = F.lower(F.concat(F.lpad(F.hex("high"), 16, "0"), F.lpad(F.hex("low"), 16, "0")))
    ipv4 = F.concat_ws(".", *[F.conv(F.substring(digits, i, 2), 16, 10) for i in range(1, 9, 2)])
    ipv6 = F.concat_ws(":", *[F.substring(digits, i, 4) for i in range(1, 33, 4)])
    return F.concat(F.when(F.col("family") == 4, ipv4).otherwise(ipv6), F.lit("/"), F.col("bits").cast("string"))


def network_blocklist(events: DataFrame, ranges: int | None = None) -> DataFrame:
    """The networks of addresses that raised a brute-force alert: network, flagged_ips, alerts.

    An address with more successful than failed logins is trusted: it is not
    flagged, and no network holds it.  Every other address with an alert lies
    in exactly one network, the widest allowed one without a trusted address.
    Repeated rows count each time, different texts of one address are one
    address, and texts that are no valid address are left out.
    """
    logins = events.groupBy("ip").agg(F.count_if(F.col("event_id") == SUCCESSFUL_LOGON).alias("successes"),
                                      F.count_if(F.col("event_id") == FAILED_LOGON).alias("failures"), F.lit(0).cast("long").alias("alerts"))
    alerts = bursts.ip_bursts(events, ranges=ranges).groupBy(F.col("flag_value").alias("ip")).agg(
        F.lit(0).cast("long").alias("successes"), F.lit(0).cast("long").alias("failures"), F.count(F.lit(1)).alias("alerts"))
    addresses = (with_address_bits(logins.unionByName(alerts), "ip").groupBy("family", "high", "low")
                 .agg(F.sum("alerts").alias("alerts"), (F.sum("successes") > F.sum("failures")).alias("trusted"))
                 .where("trusted or alerts > 0"))
    address = F.when(F.col("trusted"), F.struct("family", "high", "low"))
    near = with_nearest(addresses, address, ["family", "high", "low"], "below", "above", ranges).where("not trusted")
    widest = F.when(F.col("family") == 4, WIDEST_IPV4).otherwise(WIDEST_IPV6)
    sized = near.withColumn("bits", F.greatest(widest, _shared_bits("below") + 1, _shared_bits("above") + 1))
    # Shifting by 64 would change nothing, so empty and full halves are named.
    network = sized.select(
        "family", "bits", "alerts", F.expr("if(bits < 64, high & shiftleft(-1L, 64 - bits), high)").alias("high"),
        F.expr("if(bits > 64, low & shiftleft(-1L, 128 - bits), 0L)").alias("low"))
    return (network.groupBy("family", "high", "low", "bits").agg(F.count(F.lit(1)).alias("flagged_ips"), F.sum("alerts").alias("alerts"))
            .select(_network_text().alias("network"), "flagged_ips", "alerts"))
