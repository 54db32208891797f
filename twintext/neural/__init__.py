"""Neural models whose weights are stored in a Spark table and trained shard by shard."""
