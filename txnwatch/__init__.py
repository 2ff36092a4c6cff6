"""Bank transaction risk analytics on Spark.

One set of DataFrame operators, shared by batch jobs and Structured Streaming,
flags suspicious card events by rule, computes event-time fraud metrics, rates
customers, lists transactions to block, and serves the results as ranked and
paged searches, dashboard panels and alert outboxes.

Layout:

- ``functions``  column expressions (flag test, event time, risk level, text)
- ``sources``    table readers, topic decoding, sinks
- ``operators``  DataFrame -> DataFrame building blocks
- ``plans``      batch jobs over a folder of input tables
- ``streaming``  Structured Streaming jobs
"""

__version__ = "0.1.0"
