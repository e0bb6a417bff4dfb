"""tickframe: Spark-native analytics for daily price bars.

The package turns staged open/high/low/close/volume bars into cleaned bars,
per-symbol technical indicators, equal-weight portfolio series, per-symbol
risk tables and dashboard exports.  Every operator is a function from
DataFrame to DataFrame built from Spark's own expressions, so Catalyst plans
the work and the same code runs on a laptop or a large cluster.

Sub-packages:

* ``functions`` - Column builders (date parsing, safe ratios, signal labels,
  window specs).
* ``sources``   - readers and writers with declared schemas.
* ``operators`` - the analytics themselves.
* ``plans``     - end-to-end jobs that read tables from a folder.
* ``streaming`` - Structured Streaming ingestion of bar deliveries.
"""

__version__ = "0.1.0"
