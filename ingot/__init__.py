"""Bronze, silver and gold loads that merge an acquired company's exports into the parent's star schema."""

import sys

from pyspark import cloudpickle

from ingot.session import build_session
from ingot.settings import Settings
from ingot.sources.warehouse import Warehouse

__all__ = ["Settings", "Warehouse", "build_session"]

# Pickle the few Python functions that tasks use by value, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
