"""Batch jobs with side effects: publishing to topics, writing tables or saving models."""
