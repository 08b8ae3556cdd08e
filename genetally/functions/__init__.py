"""Row-level rules as Column expressions.

They use only built-in functions, so they work in both batch and streaming queries, and they return the same
values with ANSI mode on or off.
"""
