"""humeur: opinion tracking over social-media posts on Apache Spark.

The package is organised in layers:

* ``humeur.functions`` — ``Column -> Column`` building blocks (text cleaning, lexicon
  lookup, keyword matching, archive cell formatting, time parsing).
* ``humeur.sources`` — table loaders, the post schema, the feed parser and readers for
  lexicon files.
* ``humeur.operators`` — ``DataFrame -> DataFrame`` operators built from those functions
  (cleaning, scoring, subject matching, features, Naive Bayes, evaluation, archive).
* ``humeur.plans`` — the named queries: each takes ``(spark, tables_dir)`` and returns
  a DataFrame.
* ``humeur.streaming`` — Structured Streaming jobs (subject tracking, archive upsert,
  place collection, opinion over time).
"""

__version__ = "0.1.0"
