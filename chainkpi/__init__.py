"""Bitcoin and Ethereum KPIs on Spark, from raw feeds and blockchain exports to dashboard views."""

__version__ = "0.1.0"
