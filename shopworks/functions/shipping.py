"""Ship executor-side Python with the job.

Grouped-map functions are pickled by value, so executors need only PySpark and pandas, not an
installed copy of this package.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle


def by_value(module_name: str) -> None:
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
