"""pickwise: rule-based product recommendation on Apache Spark.

The library scores a wide table of per-user financial features into an
explained top five of products per user, serves one product per app surface
for tables or streams of requests, and feeds the impressions it serves back
into later scores as fatigue.  Every job is a Spark DataFrame plan built from
built-in expressions; see README.md for the map of modules.
"""

__version__ = "0.1.0"
