"""tributary: prepare and reconcile daily water and climate station observations on Spark.

The package reads station catalogs and daily readings from three source feeds
(hydrometric, sensor, climate), cleans and reshapes them to one row per station
and day, compares them with what a target store already holds, and produces the
inserts, patches and station changes that bring the store up to date.  It also
carries the analytical jobs a hydrology data team runs over the same tables.
"""

__version__ = "0.1.0"
