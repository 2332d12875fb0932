"""Structured Streaming archivers and the streamed run ledger."""
