"""Read inputs with explicit schemas and write outputs atomically."""
