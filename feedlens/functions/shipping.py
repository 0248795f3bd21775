"""Ship a module's code with the tasks that run it.

Functions handed to ``mapInPandas`` or a pandas UDF are pickled; by default a
module-level function is pickled by reference and the executor must be able to
import the package.  Registering the module for pickling by value sends its
code along, so executors need nothing installed beyond PySpark, pandas and NumPy.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship_with_tasks(module_name: str) -> None:
    """Pickle the functions and classes of ``module_name`` by value."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
