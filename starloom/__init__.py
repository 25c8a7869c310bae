"""Starloom: dimensional warehouse loading on PySpark.

Builds dimensions, bronze and silver fact tables, and gold reports from raw exports, relational
tables and a feed of order files.
"""

__version__ = "0.1.0"
