"""The target pipelines and everything computed from them."""
