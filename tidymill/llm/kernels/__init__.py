"""NumPy algorithms that tasks run on one bounded shard, tile or block of rows."""
