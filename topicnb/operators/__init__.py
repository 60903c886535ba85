"""DataFrame-to-DataFrame building blocks of training, scoring and evaluation."""
