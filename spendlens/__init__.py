"""spendlens: advertising spend analytics on Spark.

The package merges daily exports of several ad platforms into one fact
table, derives cost, conversion, video and engagement rates per row, tags
every row with its campaign objective and funnel stage, audits the merge,
and answers budget questions on the result: blended KPIs under any filter,
spend shares, daily and weekday trends, campaign rankings, outliers and
the projected effect of moving spend between platforms.

Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst can prune columns, push filters
into the Parquet scans and run whole-stage code generation.
"""

__version__ = "0.1.0"
