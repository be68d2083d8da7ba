"""Product feature definitions, grouped into families, and the feature table built from them."""
