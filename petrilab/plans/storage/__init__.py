"""Jobs for the object store and files in shared storage."""
