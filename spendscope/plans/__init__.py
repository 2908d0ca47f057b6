"""Runnable jobs over the input tables, and the store they publish to."""
