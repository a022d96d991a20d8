"""DataFrame transformations and model fitting. These operators never write to named tables."""
