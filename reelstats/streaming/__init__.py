"""Structured Streaming jobs over the rating feed.

Each job reads a folder of arriving Parquet files as a stream, keeps its state
in a checkpoint folder under the job's output folder, and writes through a sink
that is exactly-once across restarts: Spark's file sink for appends, or a
``foreachBatch`` writer that publishes one version per micro-batch id and skips
a batch id it has already published.
"""
