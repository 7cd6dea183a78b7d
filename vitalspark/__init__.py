"""vitalspark: anomaly detection on patient vital signs with Spark.

The package profiles and cleans readings, derives physiological and
sliding-window features, trains and applies an isolation forest and a
dense autoencoder on the cluster, grades and explains anomalies against
each patient's baseline, decides alerts under a cooldown and reports on
the anomaly log.  Everything is expressed as DataFrame transformations,
so the same code runs on a laptop and on a large cluster.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"


def _ship_with_closures() -> None:
    """Serialize this package's functions by value inside Spark closures.

    Pandas UDFs and grouped-map functions defined here then run on Python
    workers that do not have the package installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_closures()
