"""Text corpus preprocessing for language-model training: filtering, deduplication, tokenisation and packing.

Each module implements one Spark operator. The vectorised code that runs in their tasks is in `kernels`.
"""
