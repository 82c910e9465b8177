"""clickrank: popularity recommendation and log analytics for hotel-search logs on Spark.

Every public function takes and returns Spark DataFrames. Column names, keys, k, click
weights and vocabularies are arguments; the hotel-search layout in :mod:`clickrank.schemas`
is the default preset.

Sub-packages:

* ``sources``   -- typed readers, the commit-marked store, table publishing and file sinks
* ``functions`` -- column expressions: time parsing, time features, one-hot, ranked lists
* ``operators`` -- DataFrame operators: preparation, popularity models, the fallback cascade,
  daily statistics, profiles, features, classifiers and evaluation
* ``plans``     -- runnable jobs of ``(spark, data_dir)`` that read the log tables
* ``streaming`` -- Structured Streaming versions of ingest, daily counts, model refresh and
  request answering
"""

# Part of the path of saved results: raise it whenever a change alters what a job returns.
__version__ = "0.3.1"
