"""Tests for talentlens."""
