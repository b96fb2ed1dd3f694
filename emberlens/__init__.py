"""emberlens: distributed analytics over emergency-call logs on Apache Spark.

The package types raw fire-department call logs, cleans and corrects them,
breaks them down by type, area, time and place, clusters locations, and
trains tree models that predict a call's group from where and when it came
in. Every job is a DataFrame plan: Spark partitions, shuffles and optimises
the work, so the same code runs on a laptop and on a large cluster.

Sub-packages:

* ``sources``   -- readers for the stored tables and the raw CSV export lines
* ``functions`` -- column expressions: parsing rules, distances
* ``operators`` -- reusable DataFrame transformations
* ``ml``        -- feature preparation, clustering and classification
* ``plans``     -- complete jobs, each ``(spark, tables_dir) -> DataFrame``
* ``streaming`` -- Structured Streaming jobs over the call log
"""

__version__ = "0.1.0"
