"""Jobs and reports, composed from sources, operators and models.

A function that takes ``(spark, data_dir)`` reads the tables in ``bindloom.schemas.TABLE_SCHEMAS``
from that directory and returns its result. If it writes files, it also takes ``out_dir``; when
that is omitted, files go to a scratch directory that lasts for the lifetime of the application.

A ``.sql`` file next to a module is the DuckDB reference query for the same result. The tests
compare the two.
"""
