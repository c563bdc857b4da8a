"""Streaming jobs that update tables as feed files arrive and resume from their checkpoints."""
