"""Scalar expressions for cleaning raw fields and interpreting codes."""
