"""Structured Streaming jobs over the address feed, tickets and sales."""
