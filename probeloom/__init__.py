"""Robust multi-array average (RMA) preprocessing of microarrays on Spark."""

import sys

from pyspark import cloudpickle

from probeloom.operators.annotation import Chip, build_annotation
from probeloom.operators.background.correction import background_correct
from probeloom.operators.normalization.exact import quantile_normalize
from probeloom.operators.summarization.options import PolishOptions, PolishTable
from probeloom.operators.summarization.polish import median_polish, summarize
from probeloom.schema import HeaderError, Level, infer_level

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "Chip",
    "HeaderError",
    "Level",
    "PolishOptions",
    "PolishTable",
    "background_correct",
    "build_annotation",
    "infer_level",
    "median_polish",
    "quantile_normalize",
    "summarize",
]
