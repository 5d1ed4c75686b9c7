"""Air-quality analytics and 72-hour forecasting for any number of sites, on Apache Spark."""

__version__ = "0.1.0"
