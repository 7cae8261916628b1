"""A market-data warehouse on PySpark.

One-minute candles come from two sources: batch data from the exchange, and aggregates of the live
trade stream. The package loads both, models them as a star schema and reports discrepancies.
"""

__version__ = "0.1.0"
