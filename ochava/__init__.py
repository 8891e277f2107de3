"""Ochava: a PySpark warehouse and market analytics library for property listings."""

from ochava.rules import CleaningRules, ZoneRule
from ochava.session import build_session
from ochava.settings import LoadSettings
from ochava.sources.warehouse import Warehouse

__all__ = ["CleaningRules", "LoadSettings", "Warehouse", "ZoneRule", "build_session"]
