"""Latent semantic analysis of large text collections on Apache Spark."""

import sys

from pyspark import cloudpickle

from conceptspace.model import LsaModel
from conceptspace.operators.terms import Lexicon
from conceptspace.sources.tables import Table, select_documents

__all__ = ["Lexicon", "LsaModel", "Table", "select_documents"]

# Pickle task-side helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
