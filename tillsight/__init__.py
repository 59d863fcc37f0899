"""Retail customer KPIs on Apache Spark.

Every job and report is a function ``(spark, source, ...) -> DataFrame``. ``source`` is either the
directory containing the star schema or a :class:`Warehouse` that overrides the default tables or
business rules.
"""

import sys

from pyspark import cloudpickle

from tillsight.rules import DEFAULT_RUN_DATE, Rules
from tillsight.sources.warehouse import Warehouse

__all__ = ["DEFAULT_RUN_DATE", "Rules", "Warehouse"]

# Serialize task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
