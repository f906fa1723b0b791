"""Preparation of text, embedding and token data for training language models."""
