"""DataFrame transformations that are generic over key columns and types."""
