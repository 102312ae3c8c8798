"""Typed scans of the catalog tables and review sheets."""
