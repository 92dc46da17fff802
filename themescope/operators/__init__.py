"""DataFrame-to-DataFrame operators of the span pipeline."""
