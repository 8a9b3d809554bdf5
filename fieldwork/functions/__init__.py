"""Column expressions shared by the operators. All are built-in Spark expressions, so they
stay inside whole-stage code generation."""

from fieldwork.functions.geometry import grid_cell, squared_distance, distance
from fieldwork.functions.parsing import parse_decimal, is_decimal_literal, is_digits
from fieldwork.functions.tokens import line_tokens
from fieldwork.functions.randomness import unit_hash, uniform_int, cycle_pos

__all__ = ["grid_cell", "squared_distance", "distance", "parse_decimal", "is_decimal_literal",
           "is_digits", "line_tokens", "unit_hash", "uniform_int", "cycle_pos"]
