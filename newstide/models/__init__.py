"""Models trained on news and feedback: predictions, clusters, themes and word vectors."""
