"""Models trained across all customers or products, using Spark ML and DataFrame features."""
