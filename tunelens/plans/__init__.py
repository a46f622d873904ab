"""Jobs.  Each public job takes ``(spark, data_dir)`` -- a folder holding the
Parquet tables -- and returns the job's result as a DataFrame.  Jobs that write
tables put them under the session's shared work folder (``spark.checkpoint.dir``).
"""
