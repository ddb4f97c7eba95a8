"""Operators that turn a raw corpus into training data for language models.

Each operator module defines a Spark job. ``kernels`` contains the NumPy routines that tasks run on
bounded-size batches, and ``support`` contains utilities shared between jobs. Nothing else in the
library depends on this package.
"""
