"""Column expressions shared by the operators.

All of them are built from Spark's own functions, so they run JVM-side
inside whole-stage code generation and work on batch and streaming inputs.
"""

from retailflow.functions.cards import mask_card
from retailflow.functions.rewards import name_key, purchase_amount, reward_points
from retailflow.functions.text import banner, trace_line, printer_line
from retailflow.functions.wire import (
    DATE_OUT_PATTERN,
    encode_json,
    parse_purchase_date,
)

__all__ = [
    "DATE_OUT_PATTERN",
    "banner",
    "encode_json",
    "mask_card",
    "name_key",
    "parse_purchase_date",
    "printer_line",
    "purchase_amount",
    "reward_points",
    "trace_line",
]
