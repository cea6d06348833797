"""viewhouse: a Spark-native page-view warehouse and event-mart toolkit.

The library turns fetched JSON view documents into a partitioned Parquet lake,
loads the lake into a fact table keyed by surrogate page ids, keeps daily event
marts fresh, audits the warehouse's keys, and reports how two page series move
together per calendar period.  Every operator is a function from DataFrames to
DataFrames built from Spark's own relational operators, so the same code runs
on a laptop session and on a large cluster.

Packages:
    sources    -- table readers, the warehouse store, lake, HTTP and JDBC I/O
    functions  -- column expressions: calendar units, names, documents, events
    operators  -- DataFrame operators (reports, marts, loads, audits)
    plans      -- end-to-end jobs with the signature ``job(spark, root)``
    streaming  -- Structured Streaming versions of the marts, ingest and load
"""

__version__ = "0.1.0"
