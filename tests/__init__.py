"""Tests for the shelfwise library."""
