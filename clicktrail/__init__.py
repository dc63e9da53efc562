"""clicktrail: clickstream analytics on Spark DataFrames and Structured Streaming.

The package turns raw tab-separated shopping-site logs into analysis tables:

* ``sources``   read and write line files, tables and broker message streams;
* ``functions`` column expressions: positional fields, lenient times, typed
  coercion, guarded measures, text normal forms and rendering;
* ``operators`` DataFrame-to-DataFrame building blocks: joins (including the
  interval semi join), aggregates and keyed set comparison;
* ``plans``     whole jobs and their queries: bounce journey, snapshot diff,
  table cleaning, grouped metrics and input quality;
* ``streaming`` the click-stream normaliser on Structured Streaming.
"""

__version__ = "0.1.0"
