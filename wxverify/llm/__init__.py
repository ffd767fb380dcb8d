"""Training-data operators: filtering, deduplication, scoring, packing and storage of text corpora."""
