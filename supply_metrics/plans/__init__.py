"""Queries and layer builds.

Query functions take ``(spark, raw_dir)`` and return a DataFrame computed from
the extracts in ``raw_dir`` (or from layers they build under the session's
shared folder). Building blocks such as ``measure_query``, ``snapshot``,
``build_silver`` or ``refresh_months`` take DataFrames or explicit folders.
Where a query's result can be stated in plain SQL, the statement sits next to
it as a ``*_SQL`` constant and the tests compare the two.
"""
