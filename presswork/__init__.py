"""Distributed text classification and reporting for digitised newspaper archives.

The package turns a corpus of dated issues and a publisher directory into
labelled, cleaned and featurised paragraphs, trains a logistic regression
model on them and reports on its scores at paragraph, issue and publisher
level.  Every step is a Spark DataFrame transformation or an MLlib stage.

Modules:

- ``sources``: declared schemas, table readers, CSV and model storage.
- ``functions``: ``Column`` builders (text cleaning, labels, probabilities).
- ``operators``: ``DataFrame -> DataFrame`` building blocks.
- ``plans``: multi-step jobs that read tables and write results.
- ``streaming``: Structured Streaming versions of the ingest and merge jobs.
- ``jobs``: one function per named query, taking ``(spark, data_dir)``.
"""

__version__ = "0.1.0"
