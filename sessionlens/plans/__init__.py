"""Whole jobs: each query reads the tables under a folder and returns a DataFrame.

Each module also carries reference SQL (DuckDB dialect, over views named
after the tables) that states what its queries return; the tests compare
the two.
"""
