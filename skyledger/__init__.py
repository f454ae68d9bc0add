"""skyledger: loyalty-programme analytics on Spark.

Churn scoring, retention, tier performance, data preparation, audits and
reporting for an airline frequent-flyer programme, written as composable
DataFrame functions over built-in Spark expressions.

Layout:

* ``functions``  – Column -> Column expressions (score ladders, rounding, keys)
* ``operators``  – DataFrame -> DataFrame transforms (prepare, churn, ...)
* ``sources``    – table readers, CSV extract reader, file and JDBC sinks
* ``plans``      – runnable jobs taking ``(spark, tables_dir)``
* ``streaming``  – Structured Streaming jobs over activity deliveries
"""

__version__ = "0.1.0"
