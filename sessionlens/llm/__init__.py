"""Preparation of text, vectors and dialogues for training language models."""
