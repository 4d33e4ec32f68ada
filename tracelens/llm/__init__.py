"""Operators that prepare text, embedding and web-page tables for model training."""
