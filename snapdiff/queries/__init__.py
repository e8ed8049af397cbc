"""Built-in jobs over the dataset in ``snapdiff.sources.dataset``. Each job is a function of ``(spark, data_dir)``.

Jobs that write tables also accept ``workspace``, a directory in which to persist the tables so that the job can resume.
Most jobs have a matching ``*_SQL`` constant: a DuckDB reference query that the tests compare the job's output against.
"""
