"""Tests for the pagetide library."""
