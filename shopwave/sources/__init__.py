"""Readers for raw message topics, change envelopes, the app log and archives."""
