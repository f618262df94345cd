"""fraudlens: rare-fraud analytics on Spark DataFrames.

The package cleans and labels raw bank transaction feeds, splits them by time
and class, builds calendar, entity and behavioural risk features, encodes and
rebalances training data, trains and explains tree ensembles with MLlib, and
chooses and evaluates alert thresholds by F-score, cost or review capacity.

Layout:

* ``sources``   reading raw tables, dictionary-driven typed loads, JSON Lines.
* ``functions`` column-level parsers and seeded, partition-independent draws.
* ``operators`` DataFrame-to-DataFrame building blocks (dedup, splits,
  features, encoding, neighbours, resampling, rules, curves, metrics, models).
* ``plans``     whole jobs that read the tables and compose the operators.
* ``streaming`` Structured Streaming jobs over arriving transactions.
"""

__version__ = "0.1.0"
