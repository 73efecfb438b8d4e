"""DataFrame-to-DataFrame transformations that do not publish any output."""
