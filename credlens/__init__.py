"""Credential-exposure analytics for security research, on Apache Spark.

The library imports one-JSON-file-per-device research data into Parquet tables and measures
exposure by country, domain, service and password reuse. Passwords are opaque hashed tokens that
are only ever counted and compared.
"""

__version__ = "0.1.0"
