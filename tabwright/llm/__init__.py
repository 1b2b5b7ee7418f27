"""Text corpus preparation for language-model training: cleaning, deduplication, scoring, mixing and tokenisation.

The text operators take a DataFrame with an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

* NULL text is treated as an empty string, and texts are never truncated.
* Each input row produces one output row, including duplicates, and empty input produces empty output.
* Extra columns never affect results. When passed through, they are overwritten by output columns of the same name.

Nothing else in the library depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its third-party dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
