"""runlens: table and stream jobs over job, run and workflow history.

Every public operator takes DataFrames (or a table folder) and returns a
DataFrame. Nothing is collected to the driver; the work is expressed with the
DataFrame API so Catalyst can prune, push down and pick join strategies.
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle runlens functions by value, so executors need not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
