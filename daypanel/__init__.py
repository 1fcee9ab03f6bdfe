"""daypanel: daily panels and next-day mood models from long reading logs, on Spark.

The library turns a long, irregular log of per-participant readings (questionnaire answers,
phone activity, calls, messages and seconds spent in app categories) into one row per
participant and day, finds runs of consecutive days, imputes missing values, builds
trailing-window features and five-day sequences, and trains and scores forests and a small
recurrent network. Every stage is a DataFrame transformation or a ``pyspark.ml`` estimator,
so the data stays distributed; the driver only ever holds statistics, model weights and
short lists of names.

Layout:

- ``sources``: readers and writers for the event log, specs, predictions and export files.
- ``functions``: column expressions shared by the operators (validity, classes, codes).
- ``operators``: the DataFrame -> DataFrame building blocks.
- ``plans``: end-to-end jobs over a folder of tables, one function per named job.
- ``streaming``: Structured Streaming versions of the panel, the audit and the ingest.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
