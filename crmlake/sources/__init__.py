"""Readers and writers: CRM tables, the inbound message feed, table runs and JSON export."""
