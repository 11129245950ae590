"""Operators for preparing language-model training corpora: finding secrets and
licences, removing copies, naming languages, mixing, packing and sharding."""
