"""Threshold alerts over windowed sensor readings, on Spark."""

import sys

from pyspark import cloudpickle

from bandwatch.plans.alerting import AlertPlan
from bandwatch.sources.rule_files import read_rule_file
from bandwatch.sources.stored import read_output
from bandwatch.sources.topics import Broker, FolderTopic, KafkaTopic
from bandwatch.spec import AlertSpec, Measure, PayloadSchema, WindowShape

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "AlertPlan",
    "AlertSpec",
    "Broker",
    "FolderTopic",
    "KafkaTopic",
    "Measure",
    "PayloadSchema",
    "WindowShape",
    "read_output",
    "read_rule_file",
]
