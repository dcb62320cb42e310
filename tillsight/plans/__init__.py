"""Ready-to-run queries and jobs.

Every query here is a function of ``(spark, tables)``: ``tables`` is the
folder holding the Parquet tables (``basket_lines.parquet`` and friends).
The query reads what it needs and returns a lazy DataFrame; jobs that write
files put them in a fresh folder below the session's checkpoint folder.
Where the result can be stated in SQL, the SQL sits beside the query as a
constant named ``<QUERY>_SQL`` over views named like the tables.
"""
