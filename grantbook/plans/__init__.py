"""Multi-step jobs that read from and write to storage: clean, load, publish, refresh."""
