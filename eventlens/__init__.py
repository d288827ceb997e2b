"""eventlens: event analytics on Spark DataFrames and Structured Streaming.

Modules:

- ``sources``   table readers, text and generated inputs, message-bus reader
- ``functions`` column-level parsers and formatters (payments, rules, binary)
- ``operators`` DataFrame -> DataFrame operators (windows, joins, sequences)
- ``rules``     the dynamic fraud-rule engine
- ``sinks``     file sinks and client-injected external sinks
- ``streaming`` Structured Streaming jobs (replay, restart, live rules)
- ``plans``     named jobs taking ``(spark, root)`` that read tables and run
                one query end to end
"""

__all__ = ["sources", "functions", "operators", "rules", "sinks", "streaming", "plans"]
