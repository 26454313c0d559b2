"""barlake: daily market bars (OHLCV) from landed API responses to a loaded, verified table.

The library is a set of DataFrame-to-DataFrame operators (``barlake.operators``), column
expressions (``barlake.functions``), readers and writers (``barlake.sources``,
``barlake.sinks``), multi-step jobs (``barlake.plans``) and Structured Streaming jobs
(``barlake.streaming``). ``barlake.jobs`` binds each of them to a folder of Parquet tables.
"""

__version__ = "0.1.0"
