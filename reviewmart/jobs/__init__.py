"""Job entry points: each takes a SparkSession and a landing folder of feed
tables (see ``sources.tables``) and returns the job's result DataFrame."""
