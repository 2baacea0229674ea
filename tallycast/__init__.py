"""Clean, model and forecast daily outbreak counts with Apache Spark."""
