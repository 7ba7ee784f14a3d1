"""Adapters for embedding and language models, with deterministic stubs for dry runs."""
