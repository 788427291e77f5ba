"""Ready-made jobs: each binds an operator to a data folder and default parameters.

``jobs()`` lists them by name for the command line and the test suite.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]
