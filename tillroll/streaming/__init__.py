"""Structured Streaming jobs over hourly order-line drops.

Drops land as CSV files under one root folder.  Each file holds the five
raw order-line columns plus ``arrived_at`` (the delivery time of each line)
and ``source_file`` (the hourly file that carried it).  Every job
checkpoints its progress, runs until the available files are processed
(``availableNow``) and resumes from its checkpoint on the next run, so a
stop or a restart neither loses nor repeats a line.

Running reports are kept as changelogs: a stateful operator emits the
current value of every key it touched in a trigger, with a version, to an
append-only Parquet sink; the report is the latest version per key.
"""
