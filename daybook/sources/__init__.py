"""Read and write Parquet tables on any file system that Spark supports."""
