"""Jobs: read tables from a folder, run operators, write results.

:mod:`salesstar.plans.jobs` has one function per job, each taking
``(spark, base_dir)``; :mod:`salesstar.plans.storage` holds the writers.
"""
