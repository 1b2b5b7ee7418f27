"""Tabular feature engineering, profiling, feature selection and boosted-tree evaluation on Spark.

The package follows three conventions:

* Missing values are NULL. The readers in ``tabwright.sources`` convert NaN to NULL; pass any other
  DataFrame through ``tabwright.operators.columns.nan_to_null`` first.
* Row order is never assumed. Order-dependent operations use explicit sort columns.
* Random values are hashed from a seed and a row id, so they are stable across repartitioning and task retries.
"""

__version__ = "0.1.0"
