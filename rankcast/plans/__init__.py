"""Job definitions. Each job takes a SparkSession and a data directory and returns a DataFrame.

Jobs that write tables, models or reports also take an `output_dir`.
"""
