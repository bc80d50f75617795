"""Find relatives among person records with Spark."""

__version__ = "0.1.0"
