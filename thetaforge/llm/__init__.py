"""Operators for preparing language-model training text at scale.

Each module holds one operator with its own general interface, and a report
function of ``(spark, data_dir)`` that applies it to a stored table. Nothing
else in the library imports this subpackage.
"""
