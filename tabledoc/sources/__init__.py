"""Readers and writers for input tables, text and XML files, directories and external databases."""
