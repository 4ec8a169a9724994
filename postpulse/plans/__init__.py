"""Jobs: each function takes a SparkSession and the folder holding the input
tables, runs one piece of data work on Spark, and returns its result as a
DataFrame (read back from storage where the job writes)."""
