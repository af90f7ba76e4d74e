"""Column expressions for recipe fields.

They support both batch and streaming DataFrames, and their results are independent of the session's
ANSI mode and time zone. Parameters of type ``str`` are column names.
"""
