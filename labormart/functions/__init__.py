"""Scalar column expressions: keys, lenient parsing, rounding and ratios."""
