"""Column expressions shared by the operators: text coercion and exact money arithmetic."""

from riskledger.functions.coerce import parse_amount, parse_event_time, parse_label

__all__ = [
    "parse_amount",
    "parse_event_time",
    "parse_label",
]
