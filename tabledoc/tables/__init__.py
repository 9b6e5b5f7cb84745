"""Stored tables with declared constraints and idempotent loads."""
