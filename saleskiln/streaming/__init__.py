"""Incremental processing: checkpointed streams that append, upsert or rebuild history."""
