"""Column expressions shared by the operators."""
from thetaforge.functions.irt import (
    SCALING_CONSTANT,
    correct_probability,
    item_information,
)
from thetaforge.functions.parsing import (
    encode_correctness,
    parse_item_time,
    whole_number,
)

__all__ = [
    "SCALING_CONSTANT",
    "correct_probability",
    "encode_correctness",
    "item_information",
    "parse_item_time",
    "whole_number",
]
