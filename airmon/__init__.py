"""airmon: air-quality monitor data processing on Spark.

Observations arrive as hourly samples and daily summaries from many monitors.
The package reads them (Parquet tables, header-bound CSV, zipped CSV archives),
selects them by place and pollutant, converts concentration units, attaches
monitor objectives, averages collocated instruments and lays the results out as
the EXT, AMET and STOK files that model-evaluation and space-time tools read.

Every operator is a ``DataFrame -> DataFrame`` function, so they chain with
``df.transform`` and Catalyst plans the whole job at once.  Jobs that read a
folder of tables live in :mod:`airmon.plans`; streaming jobs in
:mod:`airmon.streaming`.
"""

__all__ = ["functions", "sources", "operators", "plans", "sinks", "streaming"]
