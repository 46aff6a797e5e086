"""The change merge run as a Structured Streaming job."""
