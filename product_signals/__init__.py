"""Point-in-time features, screening and profit models for e-commerce products, built on PySpark."""
