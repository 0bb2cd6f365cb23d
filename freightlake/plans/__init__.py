"""Batch jobs that process events from Bronze through Silver and Gold into the analytics store."""
