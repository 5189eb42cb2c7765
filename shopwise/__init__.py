"""shopwise: e-commerce analytics on Apache Spark.

Loads an online shop's nested raw tables (categories, products, users, sessions,
session updates, purchases and the raw page-hit feed) into typed DataFrames and
answers revenue, customer, affinity, clickstream, catalogue, serving-table and
data-quality questions with built-in DataFrame and SQL operations.

Layout:
    sources/    reading and writing tables and files
    functions/  column expressions (money, dates, keys, pairs)
    operators/  DataFrame -> DataFrame building blocks, one module per area
    plans/      jobs of (spark, data_dir) that load tables and run operators
    streaming/  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"
