"""Utilities that preserve parallelism under data skew, where one key holds a large share of the rows."""
