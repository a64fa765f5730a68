"""Jobs over a folder of tables: each takes ``(spark, root, **parameters)``.

``root`` is the folder holding the Parquet tables (``{root}/{name}.parquet``).
Every parameter has a default, so each job also runs as ``job(spark, root)``.
"""
