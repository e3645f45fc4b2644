"""recoflow: rating-based recommenders and small classifiers on Spark DataFrames.

Subpackages:

* ``sources``   - readers with declared schemas, validation and quarantine, writers.
* ``functions`` - column expressions (text normalisation, tokenising, hashing, codes).
* ``operators`` - DataFrame-to-DataFrame building blocks (splits, aggregates, aliases,
  factor models, top-k scoring, Naive Bayes, decision trees, sketches, merges).
* ``plans``     - end-to-end jobs over a folder of tables, one function per job.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
