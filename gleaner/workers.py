"""Code that runs inside Python workers is shipped by value.

Executors need not have this package installed: the package is registered
with cloudpickle when a module whose functions run in ``mapInArrow`` or
``mapInPandas`` is imported, so those functions travel with the task.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def ship(module_name: str) -> None:
    """Pickle by value the package that ``module_name`` belongs to."""
    root = sys.modules[module_name.split(".")[0]]
    if root.__name__ not in cloudpickle.list_registry_pickle_by_value():
        cloudpickle.register_pickle_by_value(root)
