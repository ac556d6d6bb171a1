"""Tallyhouse: a sales warehouse on PySpark, from raw order exports to marts and reports."""

from tallyhouse.session import create_session
from tallyhouse.settings import RunSettings

__all__ = ["RunSettings", "create_session"]
