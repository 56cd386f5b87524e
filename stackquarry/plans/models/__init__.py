"""Machine learning models: clustering, topic modeling, classification and embeddings."""
