"""Schemas, readers and writers for raw payloads, CSV, keyed tables and topics."""
