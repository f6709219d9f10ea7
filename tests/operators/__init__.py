"""Tests comparing the generic operators with pandas, NumPy or brute-force reference implementations."""
