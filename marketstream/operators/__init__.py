"""Row-level operators on raw frames and wire records.

Each is a ``DataFrame -> DataFrame`` function made of built-in column
expressions, so it runs unchanged on batch tables and on streams and keeps
whole-stage code generation.
"""
