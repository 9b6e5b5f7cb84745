"""Spark jobs and building blocks for tables that mix ordinary columns with JSON and XML documents."""

__version__ = "0.1.0"
