"""Jobs: each reads the tables it needs from a data folder and returns (or writes) a result.

Every job here has the signature ``job(spark, data_dir, ...)`` and composes the
operators in ``churnwise.operators``.
"""
