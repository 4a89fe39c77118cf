"""A bank ledger warehouse on PySpark: extract loads, daily marts, the trial balance and its controls."""

from tallyhouse.periods import Period
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "build_session"]
