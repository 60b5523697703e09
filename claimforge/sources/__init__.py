"""Readers and writers for raw inputs, delimited files, deliveries, staged tables and keyed tables."""
