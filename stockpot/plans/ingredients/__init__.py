"""Ingredient analysis: line parsing, combinations and substitutes."""
