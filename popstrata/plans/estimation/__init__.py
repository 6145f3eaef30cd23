"""Jobs that produce approximate results from sketches, samples and fitted models."""
