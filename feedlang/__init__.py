"""feedlang: Spark jobs that turn a raw social-media feed into analysis-ready tables and a language classifier.

The package reads landed feed lines (one JSON document per line), extracts post text and language while
tolerating malformed records, filters and labels the rows, numbers categories, builds hashed TF-IDF
features and trains, applies and evaluates a random-forest classifier that tells Spanish from English.
Everything is expressed with DataFrame operations and ``pyspark.ml`` stages so Catalyst plans the work.

Layout:

- ``feedlang.sources``: readers for landed tables and newline-delimited text files, with declared schemas.
- ``feedlang.functions``: Column expressions (tolerant JSON field extraction, labels, UTC time helpers,
  sparse vector entries).
- ``feedlang.operators``: DataFrame -> DataFrame operators and ``pyspark.ml`` stages.
- ``feedlang.plans``: whole batch jobs over a folder of landed tables.
- ``feedlang.streaming``: the same jobs as restartable Structured Streaming queries.
- ``feedlang.cli``: run any job from the command line (``python -m feedlang list``).
"""

__version__ = "0.1.0"
