"""Tests for the stockstrata library."""
