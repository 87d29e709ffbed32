"""Tests for the starsift library."""
