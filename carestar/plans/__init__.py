"""Warehouse jobs, analyses, audits and the transfer graph, composed from DataFrame operations."""
