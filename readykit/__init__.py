"""readykit: profile large tables and prepare them for modelling, on Spark.

A table goes through four steps, each a Spark DataFrame operation:

* profile  - per-column facts (missing, distinct, type, moments, quantiles,
  normality, outliers, top values) and table totals;
* verdict  - six quality flags, a 0-100 score and an approach A/B/C;
* plan     - a seven-slot preprocessing plan chosen by rules, optionally
  merged with a caller's choices;
* prepare  - the plan's transforms (imputation, outlier handling, power
  transforms, rebalancing, scaling, encoding) fitted on one table and
  applied to another.

Nothing is collected to the Spark driver except fitted parameters of
bounded size (a handful of numbers per column).
"""

import sys as _sys

try:
    # Worker-side functions (grouped pandas functions, partition folds) are
    # shipped by value, so executors need no installed copy of this package.
    from pyspark import cloudpickle as _cloudpickle

    _cloudpickle.register_pickle_by_value(_sys.modules[__name__])
except (ImportError, AttributeError):
    pass

__all__ = ["__version__"]
__version__ = "0.1.0"
