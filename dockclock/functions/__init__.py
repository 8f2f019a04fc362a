"""Row-level expressions and business rules.

Most functions take and return Spark SQL expression strings. This lets the DataFrame code and the
catalog's SQL UDFs share one definition, and keeps plan construction cheap in each micro-batch.
User-supplied values are never interpolated into these strings; see ``filters``.
"""
