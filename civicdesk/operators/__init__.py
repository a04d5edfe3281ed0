"""DataFrame transformations for the request pipeline and their shared skew-handling utilities."""
