"""Query plans over a dataset folder: each public function takes
``(spark, folder)`` and returns the query's DataFrame."""
