"""loanlake: a Spark engine that turns delivered loan CSV files into a queryable Parquet lake.

Typed CSV ingestion, industry-title enrichment, postal-code and date cleaning, repeatable
batch loads and restartable streams, external and clustered tables, data-quality checks,
loan history, and the dashboard reports, all on Spark's DataFrame, SQL and Structured
Streaming APIs.
"""
