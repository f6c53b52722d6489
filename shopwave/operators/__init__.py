"""Reusable, skew-safe DataFrame operators shared by the warehouse jobs."""
