"""Tests for the stayfill library."""
