"""Delivery-performance analytics on Spark.

Loads a grocery distributor's order star schema (two fact feeds, four
dimensions), cleans and audits it, keeps the current version of every order
and order line, and reports on-time (OT), in-full (IF) and on-time-in-full
(OTIF) service levels at any grain.  Every job is a DataFrame plan of
built-in Spark functions; see ``deliverylens.plans`` for the reports.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
