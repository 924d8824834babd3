"""Approximate queries that use sketches and sampling to trade a known error for speed."""
