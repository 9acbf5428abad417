"""Data sources and sinks. All paths are Hadoop URIs (local, HDFS, S3A, ...)."""
