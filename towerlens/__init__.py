"""towerlens: radio-network planning and data-quality jobs on Spark.

The package turns raw operator tables (cell inventory, weekly and hourly cell
counters, terminal counts, subscriber usage, chatbot events, settlements,
prices and costs) into validation reports, cleaned series, forecasts,
congestion findings, upgrade and new-site models, and cash-flow valuations.

Layout:
    sources    readers, table cleaning and sinks
    functions  column expressions (calendar, geography, codes)
    operators  DataFrame -> DataFrame building blocks
    plans      named jobs of (spark, data_dir) that read tables and run operators
    streaming  Structured Streaming jobs with state and restart safety
"""

__version__ = "0.4.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value so Python workers need no install of it."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
