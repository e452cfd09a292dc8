"""Column expressions shared by the operators.  All are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from starforge.functions.dates import int_to_date, is_after
from starforge.functions.money import repaired_amount, repaired_price
from starforge.functions.text import (decode, fold, leading_padded, map_synonyms,
                                      standardize, strip_prefix)

__all__ = ["fold", "decode", "map_synonyms", "standardize", "strip_prefix",
           "leading_padded", "int_to_date", "is_after", "repaired_amount", "repaired_price"]
