"""Outputs: tab-separated report folders with their schema beside the parts."""
