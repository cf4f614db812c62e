"""Classify discourse elements in student essays as Ineffective, Adequate or Effective using Spark."""

__version__ = "0.1.0"
