"""DataFrame-to-DataFrame transformations, independent of where the results are stored."""
