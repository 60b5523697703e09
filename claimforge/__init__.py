"""Health-insurance claims analytics on PySpark.

``sources`` reads and writes tables, ``functions`` builds column expressions and ``operators`` provides
DataFrame transformations. ``anomaly`` flags anomalous rows and ``appeals`` drafts documents for them.
``jobs`` and ``streaming`` are the entry points that write outputs, and ``plans`` exposes every result
as a predefined query over a raw data directory.
"""

__version__ = "0.1.0"
