"""Structured Streaming jobs over delivered sales lines and customer versions."""
