"""Point-of-sale fraud detection: rings of customers who share identifiers, and per-sale scoring."""
