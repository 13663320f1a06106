"""roadrisk: usage-based motor insurance analytics on Apache Spark.

Telematics points (GPS and accelerometer samples of moving cars) are cleaned,
flagged and rolled up into trip and driver behaviour features, joined to
profiles, vehicles, map-cell context and claims, turned into leak-safe labels
and calibrated Spark ML risk models, and finally into premiums, portfolio
reports and validation checks.

Layout:

* ``sources``    table schemas, readers, writers and score-feed normalisation
* ``functions``  column helpers (rounding, banding, clipping) and distributed
                 ranking / running-sum building blocks
* ``operators``  ``DataFrame -> DataFrame`` transforms, one module per domain
* ``plans``      whole jobs and named queries taking ``(spark, base_dir)``
* ``streaming``  Structured Streaming ingestion and rollups
"""

__version__ = "0.1.0"
