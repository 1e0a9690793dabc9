"""End-to-end queries. Each public function takes a SparkSession and a data directory and returns a DataFrame.

Queries on the gold tables also accept a ``lake``. If one is given, they read its stored tables;
otherwise they compute the tables from the archive in the data directory. Queries that run a job
write to a new lake under ``spark.checkpoint.dir`` unless an existing lake is provided.
"""
