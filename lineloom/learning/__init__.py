"""Models trained on the access log, the catalog and labels from data stewards."""
