"""shopworks: retail analytics on PySpark.

Catalog queries, sales reports, cart and coupon pricing, batch order placement,
data-quality checks, table maintenance and streaming views of a clothing store,
each expressed as DataFrame transformations that Spark plans and distributes.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
