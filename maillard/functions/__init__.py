"""Column expressions: text cleaning, labels, order-preserving buckets, vectors."""
