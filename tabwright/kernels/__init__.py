"""The NumPy steps that run inside tasks, one Arrow batch at a time.

They travel with each task, so executors need NumPy and PyArrow but not this package.
"""

from pyspark import cloudpickle

from tabwright.kernels import (
    comoments,
    phi_k,
    tree_growth,
    tree_shapley,
    tree_swaps,
    tree_tables,
)

for _module in (comoments, phi_k, tree_growth, tree_shapley, tree_swaps, tree_tables):
    cloudpickle.register_pickle_by_value(_module)
