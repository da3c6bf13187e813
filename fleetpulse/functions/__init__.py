"""Column expressions shared by the operators.

Everything here is a built-in Spark expression, so it runs inside whole-stage code generation.
"""

from fleetpulse.functions.ids import stable_id
from fleetpulse.functions.render import epoch_millis_text, shortest_decimal_text
from fleetpulse.functions.timeparse import parse_iso_utc

__all__ = ["epoch_millis_text", "parse_iso_utc", "shortest_decimal_text", "stable_id"]
