"""Pluggable components of a rating model: tokenizer, encoder and classifier head."""
