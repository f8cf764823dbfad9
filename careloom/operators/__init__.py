"""DataFrame transformations for patient records."""
