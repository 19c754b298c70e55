"""bloomcart: set-based jobs for an online flower, balloon and party shop, on Spark.

Each capability is a function from DataFrames to DataFrames:

* ``sources``    typed table loading, declared schemas and snapshot writers
* ``functions``  reusable column expressions (text, money, validation rules, slugs)
* ``operators``  catalog queries, catalog maintenance, orders, payments, content jobs
* ``plans``      end-to-end jobs composed from operators (checkout, settlement, feed import)
* ``streaming``  Structured Streaming versions of intake, settlement and rate limiting
"""

__all__ = ["session"]


def _ship_with_tasks() -> None:
    """Pickle this package's functions by value, so pandas UDFs and grouped-map functions run
    on executors that do not have the package installed."""
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
