"""Readers and writers for the lab's shared storage."""
