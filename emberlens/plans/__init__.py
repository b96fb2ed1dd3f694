"""Complete jobs over a warehouse folder of call tables.

Every job is a function ``(spark, tables_dir) -> DataFrame``. It reads the
tables it needs from ``tables_dir`` and returns a lazy DataFrame; nothing is
computed until the caller writes or collects the result. Some modules also
hold DuckDB SQL that states the same result independently, used to test the
Spark plans.
"""
