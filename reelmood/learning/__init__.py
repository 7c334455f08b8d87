"""Text features, the sentiment classifier and the solvers that fit it."""
