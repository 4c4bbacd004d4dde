"""Text corpus preparation for language-model training: filtering, deduplication and packing.

``documents`` defines the contract shared by all operators. No other package depends on this one.
"""
