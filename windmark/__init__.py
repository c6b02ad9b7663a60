"""windmark: hourly weather-station analytics as Spark DataFrame jobs.

Station files land as raw text lines (or inside ZIP archives); the jobs parse
them with a fixed 125-column layout, average hourly measures per location and
month, then per location, and produce plot-ready heatmap tables, in batch or as
Structured Streaming queries.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value, so executor tasks need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
