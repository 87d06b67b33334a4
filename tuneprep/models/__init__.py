"""Pluggable job components: tokenizers, language models and token encoders.

Each is a small picklable object that processes one batch of rows at a time. Operators broadcast it once.
"""
