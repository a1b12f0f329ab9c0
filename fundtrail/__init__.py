"""Load, store and analyse the daily holdings of bond funds with Apache Spark."""
