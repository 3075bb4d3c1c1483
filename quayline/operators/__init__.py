"""Distributed operators not built into Spark. None of them processes an unbounded group in a single task."""
