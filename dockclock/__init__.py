"""Order fulfilment, SLA and e-commerce analytics on Apache Spark."""

__version__ = "0.1.0"
