"""Landed input tables, their declared schemas, and result sinks."""
