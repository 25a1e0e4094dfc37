"""The jobs: transforms from DataFrames to a DataFrame, and runners that read and write.

Domain modules (``retail``, ``approximate``, ``accounts``, ``catalog``,
``order_skus``, ``devices``, ``formats``) hold the transforms; ``exports``
holds the file-to-file jobs, ``sql_forms`` the Spark SQL twins of some jobs,
``sql`` the reference SQL per job, and ``runs`` the runners below.

Each ``run_<job>(spark, tables, ...)`` function reads the Parquet tables in the
folder ``tables`` (``<tables>/<name>.parquet``), runs the job over all of
their rows and returns the result as a DataFrame; jobs with a sink write it
under the session's work folder first and return what was written.
"""
