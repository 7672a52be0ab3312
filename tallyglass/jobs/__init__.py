"""End-to-end batch jobs that read from a ``Warehouse`` and write to a ``Store``.

Every job opens and validates all its inputs before writing, propagates exceptions, and returns its main
result. Jobs are safe to rerun after an interruption or for the same timestamp.
"""
