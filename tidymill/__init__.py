"""Cleaning, loading and reporting on messy business data with PySpark."""

__version__ = "0.1.0"
