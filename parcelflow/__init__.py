"""Batch and streaming PySpark jobs for a parcel carrier.

The package is organized into ``functions`` (column expressions), ``operators`` (DataFrame transformations),
``sources`` (readers and writers), ``plans`` (batch jobs built from these) and ``streaming`` (streaming jobs).
"""

__version__ = "0.1.0"
