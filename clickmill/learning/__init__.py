"""Model training: gradient-boosted conversion models and embeddings of labelled matrices."""
