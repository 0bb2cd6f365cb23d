"""Tests for freightlake."""
