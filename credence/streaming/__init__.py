"""Structured Streaming jobs: intake quarantine, application scoring and
running prediction counts, each checkpointed so a stop and restart neither
loses nor repeats rows."""
