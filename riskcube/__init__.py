"""Find and predict high-risk groups in large health surveys with Spark.

The package is layered; each layer depends only on those listed before it.

* ``schema``, ``presets`` and ``runtime``: table schemas, health survey presets, and Spark session setup.
* ``functions``: column expressions.
* ``sources``: readers and writers for tables, CSV files and JSON documents.
* ``operators``: schema-agnostic DataFrame transformations.
* ``ml``: fitted preprocessing, classifiers and their decision thresholds.
* ``plans``: batch jobs and the warehouse they load and query.
* ``streaming``: streaming jobs that update tables incrementally.
* ``queries``: predefined queries over a directory of standard tables.
* ``cli``: command-line interface with one command per job.
"""

__version__ = "0.1.0"
