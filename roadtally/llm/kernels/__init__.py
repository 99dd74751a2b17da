"""The array algorithms that tasks run on one bounded batch, shard or group."""
