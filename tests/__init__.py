"""Tests for the roadtoll library."""
