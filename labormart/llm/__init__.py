"""Preparation of training text: language, licences, duplicates, mixing, packing and storage."""
