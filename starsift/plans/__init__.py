"""Predefined queries over a directory of Parquet tables; see ``starsift.sources.tables``.

Every plan is a function ``(spark, data_dir) -> DataFrame``. Plans that write tables also accept an
``output`` directory, which defaults to a new one under the session's checkpoint directory.

Each module has a companion ``_sql`` module with equivalent DuckDB queries that are not designed
to scale. The tests validate the plans against these reference queries.
"""
