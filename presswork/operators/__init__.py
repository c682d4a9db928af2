"""DataFrame-to-DataFrame building blocks: corpus, text, features, model and reports."""
