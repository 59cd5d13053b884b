"""Lookup service access from executors: the client interface, rate limiting and fake clients."""
