"""Array algorithms that run on one bounded batch within a task. Batching is handled by Spark."""
