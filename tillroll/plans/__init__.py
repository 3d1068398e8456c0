"""Reports and jobs built from the operators.

Each module offers DataFrame-level builders (tables in, report out) and
``run_*`` functions that take a Spark session and the folder holding the
raw tables.
"""
