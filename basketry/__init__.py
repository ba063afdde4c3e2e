"""Retail basket analytics on Apache Spark.

The package turns raw grocery order history into cleaned tables, a star
schema, OLAP cubes, association rules, customer segments, predictive models,
a stream-versus-batch reconciliation and a dashboard report pack.

Layout:

* ``sources``   typed raw inputs, the versioned table store and user sampling
* ``functions`` shared column expressions (dedupe, day names, ranking, ...)
* ``operators`` DataFrame -> DataFrame building blocks, one module per area
* ``streaming`` file replay and the streamed slot aggregate
* ``plans``     stage jobs that store tables, the resumable rebuild and the
  ``(spark, root)`` query functions
"""

__version__ = "0.1.0"
