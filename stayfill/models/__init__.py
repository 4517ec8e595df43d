"""Machine learning models. Each is trained with Spark, saved, and reloaded for inference.

Feature vectors have a fixed length. Per-resort and per-source parameters are stored in lookup tables and joined
in, so model size does not grow with the data.
"""
