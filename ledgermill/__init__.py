"""Bank ledger loads, daily marts and Form 101 reporting on Apache Spark."""

from ledgermill.periods import Period
from ledgermill.session import get_session
from ledgermill.sources.warehouse import Warehouse

__all__ = ["Period", "Warehouse", "get_session"]
