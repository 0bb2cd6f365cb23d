"""Cluster runtime utilities: session settings, shared file access and scratch space."""
