"""Named reports over a folder of landing tables: each takes ``(spark, tables_dir)``.

These are the entry points a scheduler calls. Each reads the tables it needs
from ``tables_dir`` and returns a lazy DataFrame; nothing is collected.
"""
