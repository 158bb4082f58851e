"""tradeloom: market trade analytics on Spark.

Raw exchange messages become typed trade tables; trades become OHLCV candles, buy/sell imbalance and
RSI; extreme RSI readings become a signal study; tick streams become tumbling and hopping candles and
dashboard series.  Every job is a DataFrame/Spark SQL/Structured Streaming plan.

Layout:

* ``functions``  - scalar ``Column`` expressions (rounding, epoch handling, decimal truncation, ...)
* ``sources``    - table and message-record readers, batch and streaming
* ``operators``  - ``DataFrame -> DataFrame`` building blocks (candles, RSI, signals, hopping windows, ...)
* ``streaming``  - checkpointed streaming jobs and their idempotent sinks
* ``plans``      - named end-to-end jobs taking ``(spark, data_dir)``
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming", "session"]
