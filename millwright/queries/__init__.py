"""Built-in jobs and reports that run against a landing folder (see ``sources.landing``).

Every public function here takes ``(spark, data_dir)`` and returns a DataFrame. Functions that write
tables use a scratch folder and return the stored result. To retain the tables, call the job in
``plans`` or ``streaming`` with your own output path.

Each module has a matching ``<module>_sql`` with equivalent DuckDB queries. The tests compare
their results.
"""
