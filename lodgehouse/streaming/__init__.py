"""Restartable Structured Streaming flows that keep warehouse tables up to date."""
