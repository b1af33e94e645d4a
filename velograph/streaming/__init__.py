"""Structured Streaming jobs over the ride feed and the raw trip exports."""
