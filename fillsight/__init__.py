"""Spark-native under-delivery risk analytics for a pharmaceutical distributor.

The package checks inventory, purchase-order and sales extracts for quality, builds
per-product features, trains and evaluates fulfilment-rate models, scores order lines in
batch or as a stream, and turns scores into risk bands, a review queue and diagnostics.

Sub-packages:

* ``functions`` -- reusable ``Column`` builders (cleaning, safe arithmetic, bands, rules).
* ``sources`` -- table readers and writers, report and model persistence.
* ``operators`` -- DataFrame-to-DataFrame building blocks (checks, features, splits, models).
* ``plans`` -- end-to-end jobs and the named queries that read a data folder.
* ``streaming`` -- Structured Streaming jobs over incoming order-line requests.
"""

__version__ = "0.1.0"
