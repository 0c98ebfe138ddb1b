"""End-to-end jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job has the signature ``job(spark, data_dir) -> DataFrame``. Jobs that
publish results write them under the shared folder named by
``spark.checkpoint.dir`` (see :mod:`visitlens.session`) and return the
written table.
"""
