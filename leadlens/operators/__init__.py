"""DataFrame-to-DataFrame operators: cleaning, labelling, metrics, clustering, recommendation."""
