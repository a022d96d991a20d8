"""Tests for classmill."""
