"""End-to-end jobs. Each takes a SparkSession and the folder holding the input tables
(plus optional parameters and output folders) and returns its result DataFrame."""
