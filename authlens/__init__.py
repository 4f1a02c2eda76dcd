"""authlens: authentication-log analytics on Apache Spark.

Reads Windows security event logs (XML and decoded EVTX text), normalises them
into one typed event table, detects brute-force bursts per source address and
per account, scores addresses with a distributed isolation forest, attaches
locations from an address-prefix table and produces the tables that reports
and dashboards are drawn from.  Every step is a ``DataFrame -> DataFrame``
function; sinks are explicit.
"""

__all__ = ["session", "schemas"]
