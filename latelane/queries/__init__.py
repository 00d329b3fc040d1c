"""Entry points that run on an input directory: `query(spark, data_dir) -> DataFrame`.

Queries that write output also take `out_dir`. Rerunning with the same `out_dir` continues from the data
stored there; if it is omitted, they use a new directory under `spark.checkpoint.dir`.
"""
