"""DataFrame -> DataFrame operators for listings, prices and training corpora."""
