"""Turns raw application logs into queryable tables with Spark."""

import sys

from pyspark import cloudpickle

from logkiln.plans.file_ledger import FileLedger
from logkiln.plans.ingest import ingest_batches, ingest_paths, ingest_records
from logkiln.plans.promote import promote
from logkiln.session import get_session
from logkiln.sources.files import list_files
from logkiln.store.warehouse import Warehouse

__all__ = [
    "FileLedger",
    "Warehouse",
    "get_session",
    "ingest_batches",
    "ingest_paths",
    "ingest_records",
    "list_files",
    "promote",
]

# Pickle the few functions that run in Python workers by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
