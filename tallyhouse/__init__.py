"""Banking, compliance, cost and access analytics as Spark jobs."""

__version__ = "0.1.0"
