"""tabloom: tabular machine learning on Spark.

Ingest delimited text and Parquet, clean and profile tables, derive click
rates and remaining-useful-life labels, encode features, train, tune,
evaluate and persist MLlib models, and score new data in batch or with
Structured Streaming.

Sub-packages:

* ``sources``   - readers and writers for the raw file formats and staged tables
* ``functions`` - column expressions (hour of day, label normalisation, ...)
* ``operators`` - DataFrame-to-DataFrame building blocks (profiling, splits,
  encoders, ordinal ranks, metrics, model helpers)
* ``plans``     - the four workflows and their named queries
* ``streaming`` - file-stream scoring and stateful feed monitors
"""

__version__ = "0.1.0"
