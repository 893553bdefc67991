"""Predefined queries over an archive folder, each a function taking ``(spark, data_dir)``.

They run the library's operators and jobs with the default date range, months and limits.
Intermediate outputs go to a scratch folder that exists for the lifetime of the Spark application.
To persist them, call the jobs in :mod:`tastetrail.plans` and :mod:`tastetrail.streaming` directly.

Queries that can be expressed in plain SQL have an equivalent ``.sql`` file alongside them.
"""
