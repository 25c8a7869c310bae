"""Warehouse databases, tables and exactly-once loads."""
