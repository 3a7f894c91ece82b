"""Completeness checks for smart-meter interval data, on Apache Spark.

Readings flow from the meters to a head-end system (HES, upstream) and then to a meter data
management system (MDM, downstream). This package identifies which readings are missing, and why.
"""

from meterproof.days import Days
from meterproof.rules import Rules
from meterproof.sources.tables import Sources

__all__ = ["Days", "Rules", "Sources"]
