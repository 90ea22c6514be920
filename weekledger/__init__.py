"""Weekly year-over-year revenue reporting and supporting data warehouse jobs, built on PySpark."""

from weekledger.periods import AsOf

__all__ = ["AsOf"]
__version__ = "0.1.0"
