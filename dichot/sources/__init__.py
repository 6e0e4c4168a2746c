"""Readers for the service's tables and for raw delivered CSV lines."""
