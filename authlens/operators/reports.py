"""Text tables the report is laid out from (alert and anomaly sections)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from authlens.operators.numbering import ordered_row_number
from authlens.session import checkpointed


def _utc_text(ts: str) -> F.Column:
    """'YYYY-MM-DD HH:MM:SS+00:00', with '.ffffff' before the zone when micros are not 0."""
    micros = F.pmod(F.unix_micros(F.col(ts)), F.lit(1_000_000))
    base = F.date_format(F.col(ts), "yyyy-MM-dd HH:mm:ss")
    frac = F.when(micros != 0, F.concat(F.lit("."), F.lpad(micros.cast("string"), 6, "0"))).otherwise(F.lit(""))
    return F.concat(base, frac, F.lit("+00:00"))


def _quoted_list(col: str) -> F.Column:
    return F.array_join(F.transform(F.col(col), lambda v: F.concat(F.lit("'"), v, F.lit("'"))), ", ")


def alert_report_rows(alerts: DataFrame) -> DataFrame:
    """Six text columns per alert in (flag_type, flag_value, alert_no) order.

    With no alerts, a single placeholder row ('-' five times, 'No alerts detected').
    """
    alerts = checkpointed(alerts)
    numbered = ordered_row_number(
        alerts, "row_no", [F.col("flag_type"), F.col("flag_value"), F.col("alert_no")])
    rows = numbered.select(
        "row_no", F.col("flag_type").alias("type"), F.col("flag_value").alias("value"),
        _utc_text("first_seen").alias("first_seen"), _utc_text("last_seen").alias("last_seen"),
        F.col("count").cast("string").alias("count"),
        F.concat(F.lit("IPs:["), _quoted_list("sample_ips"), F.lit("] Users:["),
                 _quoted_list("sample_users"), F.lit("]")).alias("samples"))
    n = alerts.agg(F.count(F.lit(1)).alias("_n"))
    dash = F.lit("-")
    placeholder = n.where(F.col("_n") == 0).select(
        F.lit(1).cast("long").alias("row_no"), dash.alias("type"), dash.alias("value"),
        dash.alias("first_seen"), dash.alias("last_seen"), dash.alias("count"),
        F.lit("No alerts detected").alias("samples"))
    return rows.unionByName(placeholder)


def anomaly_report_rows(scored: DataFrame) -> DataFrame:
    """Six text columns per address in address order; rate to 2 and score to 4 decimals.

    Java's formatter rounds half away from zero on the value's shortest
    decimal form, so 1.125 gives '1.13'.
    """
    numbered = ordered_row_number(checkpointed(scored), "row_no", [F.col("ip")])
    return numbered.select(
        "row_no", "ip",
        F.col("total_failures").cast("string").alias("total_failures"),
        F.col("distinct_user_count").cast("string").alias("distinct_user_count"),
        F.format_string("%.2f", F.col("failures_per_min")).alias("failures_per_min"),
        F.format_string("%.4f", F.col("anomaly_score")).alias("anomaly_score"),
        F.when(F.col("anomaly_flag"), F.lit("True")).otherwise(F.lit("False")).alias("anomaly_flag"))
