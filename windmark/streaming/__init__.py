"""Structured Streaming versions of the jobs.

Every stream applies the same DataFrame transforms as the batch jobs.
Aggregating streams keep their per-key state in the state store (RocksDB) and
republish the whole current table from ``foreachBatch`` in complete mode, so a
restart from the checkpoint re-publishes the same table; appending streams use
the exactly-once Parquet file sink.
"""
