"""Streaming jobs. Each checkpoints to its output store and resumes from that checkpoint."""
