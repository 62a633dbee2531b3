"""rillet: table replication, reconciliation, cleaning, extraction and learning jobs on Spark.

Every job is a plain function from DataFrames (or a folder of tables) to DataFrames.
Sub-packages:

* ``functions``  - Column expressions (strings, prices, times, key-value text, crypto).
* ``operators``  - DataFrame-to-DataFrame building blocks (replication, reconciliation,
  cleaning, analytics, HTML and payload extraction, features and models).
* ``sources``    - readers and writers at the edges (delimited text, JSON, Avro, workbooks,
  JDBC, landed files).
* ``streaming``  - Structured Streaming jobs (change logs, topics, new-file ingestion).
* ``plans``      - named jobs that bind a folder of tables to the operators.
"""

__version__ = "0.1.0"
