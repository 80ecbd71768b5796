"""ledgerlake: a PySpark lakehouse for retail-banking data.

Raw customer, account, loan, payment and transaction drops are cleansed into
typed, one-row-per-key silver tables; silver feeds three gold marts that are
upserted on their keys; around them sit data-quality reports, SQL access,
anomaly scoring, failure alarms and batch recommendations.

Everything is expressed with the DataFrame / SQL / Structured Streaming APIs
so that Catalyst plans the work and it scales out with the cluster.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "ml"]
