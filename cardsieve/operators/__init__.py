"""DataFrame-to-DataFrame transformations. Operators do not publish output; jobs decide where to write results."""
