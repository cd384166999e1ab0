"""Supply-chain delivery and manufacturing-quality KPIs on Spark.

Raw order, shipment, batch and customer extracts are landed (bronze),
conformed into a month-partitioned star schema (silver), flagged (gold) and
measured with one registry of nine KPI definitions that works at any grouping.
Everything is expressed as DataFrame / Spark SQL plans so Catalyst prunes,
pushes down and plans the shuffles.
"""

__all__ = ["schemas"]
