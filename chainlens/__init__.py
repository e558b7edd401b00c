"""chainlens: ledger normalisation and mining-concentration analytics on Spark.

The package turns raw block and transaction documents into flat ledger
datasets (blocks, transaction metadata, inputs, outputs), loads them
incrementally without duplicates, and measures how concentrated mining
rewards are over tumbling and sliding time windows, in batch and with
Structured Streaming.

Layout:

* ``sources``    readers for the raw tables, JSON text and topic messages
* ``functions``  column expressions shared by the operators
* ``operators``  DataFrame -> DataFrame building blocks
* ``sinks``      table and topic writers (insert-if-absent, merge)
* ``streaming``  Structured Streaming jobs (monitor, live view)
* ``plans``      end-to-end jobs that take ``(spark, data_dir)``
"""

__version__ = "0.1.0"
