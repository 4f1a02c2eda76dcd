"""Source-address cleaning as column expressions (no Python per row).

Canonical form: dotted IPv4 as written (four decimal parts 0-255 without
leading zeros); IPv6 as eight lower-case four-digit groups, an IPv4-mapped
address keeping its dotted tail.  Placeholders ('', '-'), the loopback
literals '127.0.0.1' and '::1', and anything invalid become ''.

The rules are applied as a chain of projections (``with_*`` functions): each
intermediate value is its own column, so Catalyst evaluates every regular
expression once per row instead of inlining it wherever it is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from authlens.functions.text import strip_ws

# Values that mean "no address"; the test is made on the trimmed text before
# any expansion, so '0:0:0:0:0:0:0:1' is kept (expanded).
PLACEHOLDERS = ["", "-", "127.0.0.1", "::1"]

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_RE = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
_HEX_GROUP = r"[0-9a-f]{1,4}"
_GROUPS_RE = rf"^({_HEX_GROUP}(:{_HEX_GROUP})*)?\z"
_DOTTED_TAIL = rf"(?<=:){_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}\z"
# Eight groups, or '::' in place of at least one: at most seven colons, or eight with '::' at either end.
_GROUP, _COLON = "[0-9A-Fa-f]{1,4}", "(?:[^:]*:)"
_SOME_GROUPS = f"(?:{_GROUP}(?::{_GROUP})*)?"
_IPV6_RE = (rf"^(?:(?:{_GROUP}:){{7}}{_GROUP}|(?={_COLON}{{2,7}}[^:]*\z|::{_COLON}{{6}}[^:]+\z|{_COLON}{{8}}\z)"
            rf"{_SOME_GROUPS}::{_SOME_GROUPS})\z")
_MAPPED_PREFIX = "0000:0000:0000:0000:0000:ffff:"


def _with_ipv6_expanded(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the expanded form of the lower-case IPv6 text in ``src``, null if invalid."""
    t = f"_{dst}_"
    c = F.col
    df = df.withColumn(t + "tail", F.regexp_extract(c(src), r":([^:]*)$", 1))
    df = df.withColumn(t + "hex", F.when(
        ~c(src).contains("."), c(src)).when(
        c(t + "tail").rlike(IPV4_RE),
        F.concat(F.regexp_extract(c(src), r"^(.*:)[^:]*$", 1),
                 F.lower(F.hex(F.split(c(t + "tail"), r"\.").getItem(0).cast("int") * 256
                               + F.split(c(t + "tail"), r"\.").getItem(1).cast("int"))),
                 F.lit(":"),
                 F.lower(F.hex(F.split(c(t + "tail"), r"\.").getItem(2).cast("int") * 256
                               + F.split(c(t + "tail"), r"\.").getItem(3).cast("int"))))))
    df = df.withColumn(t + "halves", F.split(c(t + "hex"), "::", -1))
    df = df.withColumn(t + "left", c(t + "halves").getItem(0)).withColumn(
        t + "right", F.when(F.size(t + "halves") == 2, c(t + "halves").getItem(1)).otherwise(F.lit("")))
    empty = F.array().cast("array<string>")
    df = df.withColumn(t + "lg", F.when(c(t + "left") == "", empty).otherwise(F.split(c(t + "left"), ":", -1)))
    df = df.withColumn(t + "rg", F.when(c(t + "right") == "", empty).otherwise(F.split(c(t + "right"), ":", -1)))
    n_given = F.size(t + "lg") + F.size(t + "rg")
    valid = (c(t + "hex").isNotNull()
             & c(t + "hex").rlike(r"^[0-9a-f:]+$") & c(t + "hex").contains(":")
             & (F.size(t + "halves") <= 2)
             & c(t + "left").rlike(_GROUPS_RE) & c(t + "right").rlike(_GROUPS_RE)
             & F.when(F.size(t + "halves") == 2, n_given <= 7).otherwise(n_given == 8))
    groups = F.concat(c(t + "lg"), F.array_repeat(F.lit("0"), F.greatest(8 - n_given, F.lit(0))), c(t + "rg"))
    df = df.withColumn(t + "exp", F.when(
        valid, F.array_join(F.transform(groups, lambda g: F.lpad(g, 4, "0")), ":")))
    tail = F.split(c(t + "exp"), ":")
    dotted = F.concat_ws(".", *[F.conv(F.substring(tail.getItem(i), j, 2), 16, 10)
                                for i in (6, 7) for j in (1, 3)])
    df = df.withColumn(dst, F.when(c(t + "exp").startswith(_MAPPED_PREFIX),
                                   F.concat(F.lit(_MAPPED_PREFIX), dotted)).otherwise(c(t + "exp")))
    return df.drop(*[t + s for s in ("tail", "hex", "halves", "left", "right", "lg", "rg", "exp")])


def with_normalized_ip(df: DataFrame, src: str, dst: str) -> DataFrame:
    """Add ``dst``: the canonical address for the text in ``src`` ('' when not an address)."""
    s, v6 = f"_{dst}_s", f"_{dst}_v6"
    df = df.withColumn(s, strip_ws(F.coalesce(F.col(src), F.lit(""))))
    df = df.withColumn(v6 + "in", F.when(F.col(s).contains(":"), F.lower(F.col(s))))
    df = _with_ipv6_expanded(df, v6 + "in", v6)
    out = (F.when(F.col(s).isin(PLACEHOLDERS), F.lit(""))
           .when(F.col(s).rlike(IPV4_RE), F.col(s))
           .when(F.col(v6).isNotNull(), F.col(v6))
           .otherwise(F.lit("")))
    return df.withColumn(dst, out).drop(s, v6, v6 + "in")


def is_valid_ip(text: Column) -> Column:
    """Whether ``text`` is a valid IPv4 or IPv6 address in any standard form; null for null."""
    groups = F.when(text.contains("."), F.regexp_replace(text, _DOTTED_TAIL, "0:0")).otherwise(text)
    return F.when(text.contains(":"), groups.rlike(_IPV6_RE)).otherwise(text.rlike(IPV4_RE))


def with_address_bits(df: DataFrame, src: str) -> DataFrame:
    """The rows whose ``src`` is a valid address, with its bits: ``family`` (4 or 6), ``high`` and ``low``.

    The two halves hold the address's bits from the left, so an IPv4 address
    fills the first half of ``high``.  All texts of one address give the same bits.
    """
    c = F.col
    df = df.where(is_valid_ip(c(src))).withColumn("family", F.when(c(src).contains(":"), 6).otherwise(4))
    df = _with_ipv6_expanded(df.withColumn("_lower", F.when(c("family") == 6, F.lower(c(src)))), "_lower", "_full")
    df = df.withColumn("_octets", F.split(F.substring_index(F.coalesce("_full", src), ":", -1), r"\."))
    dotted = F.concat(*[F.lpad(F.hex(F.get("_octets", F.lit(i)).try_cast("int")), 2, "0") for i in range(4)])
    digits = (F.when(c("family") == 4, F.rpad(dotted, 32, "0"))
              .when(c("_full").contains("."), F.concat(F.lit("0" * 20 + "ffff"), dotted))
              .otherwise(F.replace("_full", F.lit(":"), F.lit(""))))
    df = df.withColumn("_digits", digits)
    return (df.withColumn("high", F.conv(F.substring("_digits", 1, 16), 16, -10).cast("long"))
            .withColumn("low", F.conv(F.substring("_digits", 17, 16), 16, -10).cast("long"))
            .drop("_lower", "_full", "_octets", "_digits"))
