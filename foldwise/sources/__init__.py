"""Readers and writers for input tables with declared schemas, CSV files and job output folders."""
