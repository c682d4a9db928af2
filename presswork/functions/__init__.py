"""Column builders: text cleaning, tag labels, probability columns and hashes."""
