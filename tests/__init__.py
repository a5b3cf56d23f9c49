"""Tests for the reelwise library."""
