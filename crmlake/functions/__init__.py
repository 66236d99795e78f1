"""Shared column expressions; all run inside the JVM (no Python UDFs)."""
