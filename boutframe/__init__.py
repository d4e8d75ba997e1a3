"""Spark jobs that turn stored web pages about combat-sport bouts into tables for analysis and modelling."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the few Python worker helpers by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
