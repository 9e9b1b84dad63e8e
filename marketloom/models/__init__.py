"""Statistical models fitted from Spark aggregates."""
