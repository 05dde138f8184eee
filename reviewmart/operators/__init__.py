"""DataFrame-in, DataFrame-out operators. None of them triggers an action."""
