"""reviewscope: a Spark-native review sentiment experiment.

The package ingests delivered review records, cleans and labels their text,
builds hashed TF-IDF features from the raw and the cleaned text, fits five
MLlib classifiers per text variant and evaluates them by review length.
Every step is a function from DataFrames to DataFrames so that Catalyst plans
the whole flow; stage results can be stored in keyed Parquet tables and
read back, which lets a stopped experiment resume from any step.

Subpackages:

* ``functions``  – Column expressions (parsing, text cleaning, labels, metrics).
* ``sources``    – readers for the review feed and the keyed table store.
* ``operators``  – DataFrame operators: ingest, cleaning, features, split,
  classifiers, evaluation.
* ``plans``      – end-to-end jobs composed from the operators.
* ``streaming``  – Structured Streaming versions of ingest, cleaning,
  scoring and evaluation.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
