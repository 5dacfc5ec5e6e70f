"""Aircraft downtime analytics on Spark.

Normalizes airline out-of-service feeds into one event table, links events to
interruption and pilot reports, reconciles reviewed sheets back into the event
store, and reports on downtime. Every job is a DataFrame plan.
"""

__version__ = "0.1.0"
